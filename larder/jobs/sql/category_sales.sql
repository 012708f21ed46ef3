WITH lines AS (SELECT DISTINCT order_item_id, menu_item_id, quantity, price FROM order_lines
               WHERE menu_item_id IS NOT NULL)
SELECT lower(trim(m.category)) AS category_key, COUNT(*) AS lines,
       CAST(SUM(l.quantity) AS DECIMAL(24,3)) AS quantity,
       CAST(SUM(l.quantity * l.price) AS DECIMAL(28,5)) AS revenue
FROM lines l JOIN menu_items m ON m.menu_item_id = l.menu_item_id
GROUP BY 1
