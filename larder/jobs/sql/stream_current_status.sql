WITH events AS (SELECT DISTINCT history_id, order_id, status, changed_at FROM status_events)
SELECT order_id, arg_max(status, (changed_at, history_id)) AS status,
       arg_max(changed_at, (changed_at, history_id)) AS changed_at, COUNT(*) AS events
FROM events GROUP BY order_id
