WITH moves AS (SELECT DISTINCT transaction_id, inventory_id, change_amount, occurred_at FROM stock_moves)
SELECT inventory_id, CAST(occurred_at AS DATE) AS day,
       CAST(COALESCE(SUM(CASE WHEN change_amount > 0 THEN change_amount END), 0) AS DECIMAL(22,4)) AS added,
       CAST(COALESCE(-SUM(CASE WHEN change_amount < 0 THEN change_amount END), 0) AS DECIMAL(22,4)) AS consumed,
       COUNT(*) AS moves
FROM moves GROUP BY 1, 2
