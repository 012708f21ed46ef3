WITH lines AS (SELECT DISTINCT order_item_id, order_id, quantity, price FROM order_lines),
per_order AS (SELECT order_id, SUM(quantity * price) AS value, COUNT(*) AS n
              FROM lines GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total,
       CAST(COALESCE(p.value, 0) AS DECIMAL(24,5)) AS line_total,
       CAST(round(COALESCE(p.value, 0), 0) AS DECIMAL(20,2)) AS rounded_total,
       COALESCE(p.n, 0) AS line_count,
       o.total_amount = round(COALESCE(p.value, 0), 0) AS matches
FROM cafe_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
