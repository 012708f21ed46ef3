WITH used AS (
  SELECT r.inventory_id, CAST(date_trunc('month', o.updated_at) AS DATE) AS month,
         l.quantity * r.quantity AS expected, 0 AS actual
  FROM (SELECT DISTINCT order_item_id, order_id, menu_item_id, quantity FROM order_lines) l
  JOIN cafe_orders o ON o.order_id = l.order_id AND o.status = 'completed'
  JOIN recipe_lines r ON r.menu_item_id = l.menu_item_id
  UNION ALL
  SELECT inventory_id, CAST(date_trunc('month', occurred_at) AS DATE), 0, -change_amount
  FROM (SELECT DISTINCT * FROM stock_moves) WHERE transaction_type = 'consumption')
SELECT i.inventory_id, i.name, u.month, sum(expected) AS expected, sum(actual) AS actual,
       sum(actual) - sum(expected) AS variance, (sum(actual) - sum(expected)) * i.price AS variance_value
FROM used u JOIN ingredients i ON i.inventory_id = u.inventory_id
GROUP BY i.inventory_id, i.name, i.price, u.month
