WITH portion AS (
  SELECT r.menu_item_id, SUM(r.quantity * i.price) AS p
  FROM recipe_lines r JOIN ingredients i ON i.inventory_id = r.inventory_id GROUP BY 1
), lines AS (SELECT DISTINCT order_item_id, menu_item_id, quantity, price, created_at FROM order_lines
             WHERE menu_item_id IS NOT NULL)
SELECT lower(trim(m.category)) AS category_key, CAST(date_trunc('month', l.created_at) AS DATE) AS month_start,
       CAST(SUM(l.quantity * l.price) AS DECIMAL(28,5)) AS revenue,
       CAST(SUM(l.quantity * COALESCE(p.p, 0)) AS DECIMAL(30,8)) AS cost,
       CAST(SUM(l.quantity * l.price) - SUM(l.quantity * COALESCE(p.p, 0)) AS DECIMAL(30,8)) AS margin
FROM lines l JOIN menu_items m ON m.menu_item_id = l.menu_item_id
LEFT JOIN portion p ON p.menu_item_id = l.menu_item_id
GROUP BY 1, 2
