SELECT i.inventory_id,
       CAST(i.quantity - COALESCE(r.reserved, 0) AS DECIMAL(20,4)) AS available_quantity
FROM ingredients i
LEFT JOIN (SELECT inventory_id, SUM(reserved_quantity) AS reserved
           FROM reservations GROUP BY inventory_id) r ON r.inventory_id = i.inventory_id
