WITH named AS (
  SELECT DISTINCT TRY_CAST(target_id AS BIGINT) AS order_id FROM api_requests
  WHERE route = 'DELETE /orders/{id}' AND regexp_matches(target_id, '^[+-]?[0-9]+$')
), gone AS (SELECT order_id FROM named WHERE order_id IN (SELECT order_id FROM cafe_orders))
SELECT g.order_id,
       (SELECT COUNT(DISTINCT l.order_item_id) FROM order_lines l WHERE l.order_id = g.order_id) AS lines_removed,
       (SELECT COUNT(DISTINCT e.history_id) FROM status_events e WHERE e.order_id = g.order_id) AS events_removed,
       (SELECT COUNT(DISTINCT r.reservation_id) FROM reservations r WHERE r.order_id = g.order_id) AS reservations_removed
FROM gone g
