WITH events AS (SELECT DISTINCT history_id, order_id, status, changed_at FROM status_events),
logs AS (
  SELECT order_id,
         MIN(CASE WHEN status = 'open' THEN changed_at END) AS opened_at,
         MIN(CASE WHEN status IN ('completed', 'canceled') THEN changed_at END) AS closed_at,
         COUNT(*) AS n
  FROM events GROUP BY order_id
)
SELECT o.order_id, o.status, o.created_at, l.opened_at, l.closed_at,
       CAST(trunc((epoch_us(l.closed_at) - epoch_us(o.created_at)) / 1000000.0) AS BIGINT) AS seconds_to_close,
       COALESCE(l.n, 0) AS events
FROM cafe_orders o LEFT JOIN logs l ON l.order_id = o.order_id
