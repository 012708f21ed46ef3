WITH clock AS (SELECT max(created_at) AS now FROM cafe_orders),
moves AS (SELECT DISTINCT transaction_id, inventory_id, change_amount, transaction_type, occurred_at
          FROM stock_moves),
used AS (
  SELECT m.inventory_id, CAST(-SUM(m.change_amount) AS DOUBLE) / 28.0 AS daily_use
  FROM moves m, clock c
  WHERE m.transaction_type = 'consumption' AND m.occurred_at >= c.now - INTERVAL 28 DAY
    AND m.occurred_at < c.now
  GROUP BY m.inventory_id
), avail AS (
  SELECT i.inventory_id, i.name,
         CAST(i.quantity - COALESCE(r.reserved, 0) AS DECIMAL(20,4)) AS available_quantity
  FROM ingredients i LEFT JOIN (SELECT inventory_id, SUM(reserved_quantity) AS reserved
                                FROM reservations GROUP BY inventory_id) r
    ON r.inventory_id = i.inventory_id
)
SELECT a.inventory_id, a.name, a.available_quantity, u.daily_use,
       CAST(a.available_quantity AS DOUBLE) / u.daily_use AS days_left
FROM avail a JOIN used u ON u.inventory_id = a.inventory_id
WHERE u.daily_use > 0 AND CAST(a.available_quantity AS DOUBLE) < 7 * u.daily_use
