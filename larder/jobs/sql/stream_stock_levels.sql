WITH moves AS (SELECT DISTINCT transaction_id, inventory_id, change_amount, occurred_at FROM stock_moves)
SELECT inventory_id, CAST(SUM(change_amount) AS DECIMAL(24,4)) AS balance, COUNT(*) AS moves,
       MAX(occurred_at) AS last_move_at
FROM moves GROUP BY inventory_id
