SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM cafe_orders
