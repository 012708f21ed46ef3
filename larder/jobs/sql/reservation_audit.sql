WITH lines AS (SELECT DISTINCT order_item_id, order_id, menu_item_id, quantity FROM order_lines
               WHERE menu_item_id IS NOT NULL),
expected AS (
  SELECT l.order_id, r.inventory_id, SUM(l.quantity * r.quantity) AS expected
  FROM lines l JOIN cafe_orders o ON o.order_id = l.order_id AND o.status = 'open'
  JOIN recipe_lines r ON r.menu_item_id = l.menu_item_id
  GROUP BY l.order_id, r.inventory_id
), reserved AS (
  SELECT order_id, inventory_id, SUM(reserved_quantity) AS reserved
  FROM reservations GROUP BY order_id, inventory_id
), both_sides AS (
  SELECT COALESCE(e.order_id, r.order_id) AS order_id,
         COALESCE(e.inventory_id, r.inventory_id) AS inventory_id,
         CAST(COALESCE(e.expected, 0) AS DECIMAL(24,6)) AS expected,
         CAST(COALESCE(r.reserved, 0) AS DECIMAL(22,4)) AS reserved
  FROM expected e FULL JOIN reserved r
    ON r.order_id = e.order_id AND r.inventory_id = e.inventory_id
)
SELECT b.order_id, o.status, b.inventory_id, b.expected, b.reserved
FROM both_sides b JOIN cafe_orders o ON o.order_id = b.order_id
WHERE b.expected <> b.reserved
