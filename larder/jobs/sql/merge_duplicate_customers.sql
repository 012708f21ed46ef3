WITH accounts AS (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS survivor
  FROM patrons
), counted AS (
  SELECT survivor, customer_id, (SELECT count(*) FROM cafe_orders o WHERE o.customer_id = a.customer_id) AS orders
  FROM accounts a
)
SELECT survivor AS customer_id,
       list(customer_id ORDER BY customer_id) FILTER (WHERE customer_id != survivor) AS merged_ids,
       CAST(coalesce(sum(orders) FILTER (WHERE customer_id != survivor), 0) AS BIGINT) AS orders_moved,
       CAST(sum(orders) AS BIGINT) AS orders
FROM counted GROUP BY survivor HAVING count(*) > 1
