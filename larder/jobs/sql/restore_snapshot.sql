WITH moment AS (SELECT TIMESTAMP '2025-06-01' AS m),
orders AS (
  SELECT DISTINCT order_id, CASE WHEN updated_at > m THEN 'open' ELSE status END AS status
  FROM cafe_orders, moment WHERE created_at <= m),
reserved AS (
  SELECT r.inventory_id, sum(l.quantity * r.quantity) AS reserved
  FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) l
  JOIN (SELECT DISTINCT * FROM recipe_lines) r USING (menu_item_id), moment
  WHERE l.created_at <= m AND l.order_id IN (SELECT order_id FROM orders WHERE status = 'open') GROUP BY ALL),
stock AS (
  SELECT inventory_id, sum(change_amount) AS quantity
  FROM (SELECT DISTINCT * FROM stock_moves), moment WHERE occurred_at <= m GROUP BY ALL)
SELECT 'cafe_orders' AS "table", order_id AS key, status, NULL AS price, NULL AS quantity, NULL AS reserved FROM orders
UNION ALL
SELECT 'menu_items', menu_item_id, NULL, coalesce(
    (SELECT new_price FROM price_changes c WHERE c.menu_item_id = i.menu_item_id AND changed_at <= m
     ORDER BY changed_at DESC, price_id DESC LIMIT 1),
    (SELECT old_price FROM price_changes c WHERE c.menu_item_id = i.menu_item_id AND changed_at > m
     ORDER BY changed_at, price_id LIMIT 1), price), NULL, NULL
FROM (SELECT DISTINCT menu_item_id, price FROM menu_items) i, moment
UNION ALL
SELECT 'ingredients', inventory_id, NULL, NULL, s.quantity, coalesce(reserved, 0)
FROM (SELECT DISTINCT inventory_id FROM ingredients) JOIN stock s USING (inventory_id)
LEFT JOIN reserved USING (inventory_id)
