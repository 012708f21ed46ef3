WITH lines AS (SELECT DISTINCT order_item_id, menu_item_id, quantity, created_at FROM order_lines)
SELECT date_trunc('hour', created_at) AS hour, menu_item_id, COUNT(*) AS lines,
       CAST(SUM(quantity) AS DECIMAL(24,3)) AS quantity
FROM lines GROUP BY 1, 2
