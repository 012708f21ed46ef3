WITH lines AS (
  SELECT DISTINCT order_item_id, menu_item_id, quantity
  FROM order_lines WHERE menu_item_id IS NOT NULL
), per_product AS (
  SELECT l.menu_item_id, m.name, SUM(l.quantity) AS qty
  FROM lines l JOIN menu_items m ON m.menu_item_id = l.menu_item_id
  GROUP BY l.menu_item_id, m.name
)
SELECT CAST(row_number() OVER (ORDER BY qty DESC, menu_item_id) AS INTEGER) AS rank,
       menu_item_id AS product_id, name, CAST(qty AS DOUBLE) AS quantity
FROM per_product
ORDER BY rank
LIMIT 10
