WITH moves AS (SELECT DISTINCT transaction_id, inventory_id, change_amount, occurred_at FROM stock_moves),
daily AS (SELECT inventory_id, CAST(occurred_at AS DATE) AS day, SUM(change_amount) AS net
          FROM moves GROUP BY 1, 2)
SELECT inventory_id, day,
       CAST(SUM(net) OVER (PARTITION BY inventory_id ORDER BY day) AS DECIMAL(24,4)) AS closing_balance
FROM daily
