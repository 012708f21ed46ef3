WITH moves AS (SELECT DISTINCT transaction_id, inventory_id, change_amount, occurred_at FROM stock_moves),
monthly AS (SELECT inventory_id, CAST(date_trunc('month', occurred_at) AS DATE) AS m, SUM(change_amount) AS net
            FROM moves GROUP BY 1, 2),
running AS (SELECT inventory_id, m, SUM(net) OVER (PARTITION BY inventory_id ORDER BY m) AS balance
            FROM monthly)
SELECT r.inventory_id, last_day(r.m) AS month_end, CAST(r.balance AS DECIMAL(24,4)) AS balance,
       i.price AS unit_cost, CAST(r.balance * i.price AS DECIMAL(28,6)) AS value
FROM running r JOIN ingredients i ON i.inventory_id = r.inventory_id
