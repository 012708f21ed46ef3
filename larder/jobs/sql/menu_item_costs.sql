WITH per AS (
  SELECT r.menu_item_id, SUM(r.quantity * i.price) AS cost,
         COUNT(*) FILTER (WHERE i.inventory_id IS NULL) AS missing
  FROM recipe_lines r LEFT JOIN ingredients i ON i.inventory_id = r.inventory_id
  GROUP BY r.menu_item_id
)
SELECT m.menu_item_id, m.name, m.price, CAST(COALESCE(p.cost, 0) AS DECIMAL(24,5)) AS cost,
       CAST(m.price - COALESCE(p.cost, 0) AS DECIMAL(24,5)) AS margin,
       COALESCE(p.missing, 0) AS missing_components
FROM menu_items m LEFT JOIN per p ON p.menu_item_id = m.menu_item_id
