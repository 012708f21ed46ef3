WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY price, inventory_id) AS position FROM ingredients
), n AS (SELECT COUNT(*) AS n FROM ingredients)
SELECT inventory_id, name, quantity, unit, price, CAST(position AS BIGINT) AS position,
       2 AS current_page, CAST(ceil(n / 25.0) AS INTEGER) AS total_pages,
       2 < ceil(n / 25.0) AS has_next_page
FROM ranked, n
WHERE position BETWEEN 26 AND 50
