WITH clock AS (SELECT year(max(created_at)) AS y FROM cafe_orders)
SELECT 'month' AS period, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       CAST(month(created_at) AS INTEGER) AS month, COUNT(*) AS total_orders
FROM cafe_orders, clock c
WHERE year(created_at) = c.y
GROUP BY 2, 3
