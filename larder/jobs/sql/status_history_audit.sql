WITH events AS (SELECT DISTINCT history_id, order_id, status, changed_at FROM status_events),
logs AS (
  SELECT order_id, arg_max(status, (changed_at, history_id)) AS last_logged, COUNT(*) AS n,
         bool_or(status = 'open') AS has_open
  FROM events GROUP BY order_id
), judged AS (
  SELECT o.order_id, o.status, l.last_logged,
         CASE WHEN l.n IS NULL THEN 'no events'
              WHEN NOT l.has_open THEN 'no open event'
              WHEN l.last_logged <> o.status THEN 'mismatch' END AS problem
  FROM cafe_orders o LEFT JOIN logs l ON l.order_id = o.order_id
)
SELECT * FROM judged WHERE problem IS NOT NULL
