WITH named AS (
  SELECT DISTINCT TRY_CAST(target_id AS BIGINT) AS inventory_id FROM api_requests
  WHERE route = 'DELETE /inventory/{id}' AND regexp_matches(target_id, '^[+-]?[0-9]+$')
), gone AS (SELECT inventory_id FROM named WHERE inventory_id IN (SELECT inventory_id FROM ingredients))
SELECT g.inventory_id,
       (SELECT COUNT(DISTINCT r.recipe_line_id) FROM recipe_lines r WHERE r.inventory_id = g.inventory_id) AS recipe_lines_removed,
       (SELECT COUNT(DISTINCT m.transaction_id) FROM stock_moves m WHERE m.inventory_id = g.inventory_id) AS ledger_rows_removed,
       (SELECT COUNT(DISTINCT r.reservation_id) FROM reservations r WHERE r.inventory_id = g.inventory_id) AS reservations_removed
FROM gone g
