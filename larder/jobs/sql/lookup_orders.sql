WITH ids AS (
  SELECT DISTINCT TRY_CAST(trim(target_id) AS BIGINT) AS id FROM api_requests
  WHERE route LIKE '%/orders/{id}%' AND regexp_matches(trim(target_id), '^[+-]?[0-9]+$')
), lines AS (
  SELECT DISTINCT order_item_id, order_id, menu_item_id, quantity, price, customization
  FROM order_lines WHERE order_id IN (SELECT id FROM ids)
), nested AS (
  SELECT order_id,
         list({'order_item_id': order_item_id, 'menu_item_id': menu_item_id,
               'quantity': quantity, 'price': price, 'customization': customization}
              ORDER BY order_item_id) AS positions
  FROM lines GROUP BY order_id
)
SELECT o.order_id, o.status, o.total_amount, o.created_at, o.updated_at, o.customer_id,
       COALESCE(n.positions, []) AS positions
FROM cafe_orders o LEFT JOIN nested n ON n.order_id = o.order_id
WHERE o.order_id IN (SELECT id FROM ids)
