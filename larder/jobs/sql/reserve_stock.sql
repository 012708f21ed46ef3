WITH lines AS (SELECT DISTINCT order_item_id, order_id, menu_item_id, quantity FROM order_lines
               WHERE menu_item_id IS NOT NULL)
SELECT l.order_item_id, r.recipe_line_id, l.order_id, r.inventory_id,
       CAST(round(l.quantity * r.quantity, 4) AS DECIMAL(12,4)) AS reserved_quantity,
       (SELECT max(created_at) FROM cafe_orders) AS created_at
FROM lines l
JOIN cafe_orders o ON o.order_id = l.order_id AND o.status = 'open'
JOIN recipe_lines r ON r.menu_item_id = l.menu_item_id
