WITH moves AS (SELECT DISTINCT transaction_id, inventory_id, change_amount FROM stock_moves),
ledger AS (SELECT inventory_id, SUM(change_amount) AS total, COUNT(*) AS moves
           FROM moves GROUP BY inventory_id)
SELECT i.inventory_id, i.quantity,
       CAST(COALESCE(l.total, 0) AS DECIMAL(20,4)) AS ledger_total,
       CAST(i.quantity - COALESCE(l.total, 0) AS DECIMAL(20,4)) AS difference,
       COALESCE(l.moves, 0) AS moves
FROM ingredients i LEFT JOIN ledger l ON l.inventory_id = i.inventory_id
