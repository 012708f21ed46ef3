WITH clock AS (SELECT date_trunc('day', max(created_at)) AS hi FROM cafe_orders),
lines AS (SELECT DISTINCT order_item_id, menu_item_id, created_at FROM order_lines)
SELECT m.name, COUNT(*) AS order_count
FROM lines l JOIN menu_items m ON m.menu_item_id = l.menu_item_id, clock c
WHERE l.created_at BETWEEN c.hi - INTERVAL 7 DAY AND c.hi
GROUP BY m.name
