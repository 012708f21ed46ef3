SELECT customer_id, name, email, phone, COALESCE(preference, '{}') AS preference
FROM patrons
WHERE customer_id IN (
  SELECT TRY_CAST(trim(json_extract_string(body, '$.customer_id')) AS BIGINT) FROM api_requests
  WHERE route = 'POST /orders' AND json_valid(body)
    AND regexp_matches(trim(json_extract_string(body, '$.customer_id')), '^[+-]?[0-9]+$'))
