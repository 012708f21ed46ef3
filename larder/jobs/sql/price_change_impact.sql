WITH c AS (SELECT * FROM price_changes WHERE old_price <> new_price),
l AS (SELECT DISTINCT order_item_id, menu_item_id, quantity, price, created_at FROM order_lines)
SELECT c.price_id, c.menu_item_id, c.old_price, c.new_price, c.changed_at,
       coalesce(sum(l.quantity) FILTER (l.created_at < c.changed_at), 0) AS units_before,
       coalesce(sum(l.quantity) FILTER (l.created_at >= c.changed_at), 0) AS units_after,
       coalesce(sum(l.quantity * l.price) FILTER (l.created_at < c.changed_at), 0) AS revenue_before,
       coalesce(sum(l.quantity * l.price) FILTER (l.created_at >= c.changed_at), 0) AS revenue_after,
       EXISTS (SELECT 1 FROM c d WHERE d.menu_item_id = c.menu_item_id AND d.price_id <> c.price_id
               AND d.changed_at > c.changed_at - INTERVAL 28 DAY
               AND d.changed_at < c.changed_at + INTERVAL 28 DAY) AS overlaps
FROM c LEFT JOIN l ON l.menu_item_id = c.menu_item_id
  AND l.created_at >= c.changed_at - INTERVAL 28 DAY AND l.created_at < c.changed_at + INTERVAL 28 DAY
GROUP BY ALL
