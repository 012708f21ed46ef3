WITH keyed AS (
  SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email
  FROM patrons
), groups AS (
  SELECT normalized_email, MIN(customer_id) AS canonical_id, COUNT(*) AS group_size
  FROM keyed GROUP BY normalized_email HAVING COUNT(*) >= 2
)
SELECT k.customer_id, g.canonical_id, k.normalized_email, g.group_size
FROM keyed k JOIN groups g ON g.normalized_email = k.normalized_email
