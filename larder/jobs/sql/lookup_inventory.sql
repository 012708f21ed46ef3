SELECT inventory_id, name AS title, quantity AS stock, unit AS measure, price AS unit_cost
FROM ingredients
WHERE inventory_id IN (
  SELECT TRY_CAST(trim(target_id) AS BIGINT) FROM api_requests
  WHERE route LIKE '%/inventory/{id}%' AND regexp_matches(trim(target_id), '^[+-]?[0-9]+$'))
