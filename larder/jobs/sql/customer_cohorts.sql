WITH active AS (
  SELECT DISTINCT customer_id, year(created_at) * 12 + month(created_at) - 1 AS m FROM cafe_orders
), cohort AS (SELECT customer_id, MIN(m) AS c FROM active GROUP BY customer_id),
sizes AS (SELECT c, COUNT(*) AS cohort_size FROM cohort GROUP BY c)
SELECT make_date(CAST(floor(a_c / 12) AS INTEGER), CAST(a_c % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(month_offset AS INTEGER) AS month_offset, customers, cohort_size
FROM (
  SELECT co.c AS a_c, a.m - co.c AS month_offset, COUNT(*) AS customers
  FROM active a JOIN cohort co ON co.customer_id = a.customer_id
  GROUP BY 1, 2
) x JOIN sizes s ON s.c = x.a_c
