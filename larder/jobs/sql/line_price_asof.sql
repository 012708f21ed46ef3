WITH lines AS (
  SELECT DISTINCT l.order_item_id, l.menu_item_id, l.created_at, l.price, m.price AS menu_price
  FROM order_lines l JOIN menu_items m ON m.menu_item_id = l.menu_item_id
), before_or_at AS (
  SELECT l.order_item_id, arg_max(c.new_price, (c.changed_at, c.price_id)) AS p
  FROM lines l JOIN price_changes c ON c.menu_item_id = l.menu_item_id AND c.changed_at <= l.created_at
  GROUP BY l.order_item_id
), later AS (
  SELECT l.order_item_id, arg_min(c.old_price, (c.changed_at, c.price_id)) AS p
  FROM lines l JOIN price_changes c ON c.menu_item_id = l.menu_item_id AND c.changed_at > l.created_at
  GROUP BY l.order_item_id
)
SELECT l.order_item_id, l.menu_item_id, l.created_at, l.price AS line_price,
       COALESCE(b.p, a.p, l.menu_price) AS price_then,
       l.price <> COALESCE(b.p, a.p, l.menu_price) AS differs
FROM lines l LEFT JOIN before_or_at b ON b.order_item_id = l.order_item_id
LEFT JOIN later a ON a.order_item_id = l.order_item_id
