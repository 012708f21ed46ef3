WITH per AS (
  SELECT customer_id, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders,
         SUM(CASE WHEN status = 'completed' THEN total_amount END) AS completed_total,
         MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
  FROM cafe_orders GROUP BY customer_id
)
SELECT p.customer_id, p.name, COALESCE(o.orders, 0) AS orders,
       COALESCE(o.completed_orders, 0) AS completed_orders,
       CAST(COALESCE(o.completed_total, 0) AS DECIMAL(20,2)) AS completed_total,
       o.first_order_at, o.last_order_at
FROM patrons p LEFT JOIN per o ON o.customer_id = p.customer_id
