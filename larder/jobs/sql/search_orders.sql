WITH lines AS (SELECT DISTINCT order_item_id, order_id, menu_item_id FROM order_lines),
matched AS (
  SELECT o.order_id, p.name AS customer_name, m.name AS item_name, o.total_amount, o.created_at
  FROM lines l
  JOIN cafe_orders o ON o.order_id = l.order_id
  JOIN patrons p ON p.customer_id = o.customer_id
  JOIN menu_items m ON m.menu_item_id = l.menu_item_id
  WHERE o.total_amount >= 5 AND o.total_amount <= 60
    AND (p.name ILIKE '%an%' OR m.name ILIKE '%an%')
)
SELECT order_id AS id, customer_name, list_sort(list(item_name)) AS items, total_amount AS total
FROM matched
GROUP BY order_id, customer_name, total_amount, created_at
