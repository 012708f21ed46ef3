WITH per_day AS (
  SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
         CAST(created_at AS DATE) AS day, COUNT(*) AS n
  FROM cafe_orders GROUP BY 1, 2, 3
)
SELECT weekday, hour, SUM(n) AS orders, COUNT(*) AS days,
       arg_max(day, (n, -epoch(day))) AS peak_day
FROM per_day GROUP BY weekday, hour
