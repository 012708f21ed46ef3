WITH clock AS (SELECT date_trunc('month', max(created_at)) AS m0 FROM cafe_orders)
SELECT 'day' AS period, CAST(day(created_at) AS INTEGER) AS day, COUNT(*) AS total_orders
FROM cafe_orders, clock c
WHERE created_at >= c.m0 AND created_at < c.m0 + INTERVAL 1 MONTH
GROUP BY 2
