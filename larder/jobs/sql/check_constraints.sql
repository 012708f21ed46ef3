SELECT DISTINCT * FROM (
SELECT 'menu_items' AS "table", 'not_null' AS rule, 'menu_item_id' AS "column", CAST(menu_item_id AS VARCHAR) AS key FROM menu_items WHERE menu_item_id IS NULL
UNION ALL
SELECT 'menu_items' AS "table", 'not_null' AS rule, 'name' AS "column", CAST(menu_item_id AS VARCHAR) AS key FROM menu_items WHERE name IS NULL
UNION ALL
SELECT 'menu_items', 'length', 'name', CAST(menu_item_id AS VARCHAR) FROM menu_items WHERE length(name) > 100
UNION ALL
SELECT 'menu_items' AS "table", 'not_null' AS rule, 'price' AS "column", CAST(menu_item_id AS VARCHAR) AS key FROM menu_items WHERE price IS NULL
UNION ALL
SELECT 'menu_items', 'enum', 'size', CAST(menu_item_id AS VARCHAR) FROM menu_items WHERE size NOT IN ('small', 'medium', 'large', 'extra_large')
UNION ALL
SELECT 'menu_items' AS "table", 'not_null' AS rule, 'category' AS "column", CAST(menu_item_id AS VARCHAR) AS key FROM menu_items WHERE category IS NULL
UNION ALL
SELECT 'menu_items', 'length', 'category', CAST(menu_item_id AS VARCHAR) FROM menu_items WHERE length(category) > 50
UNION ALL
SELECT 'menu_items', 'primary_key', 'menu_item_id', CAST(menu_item_id AS VARCHAR) FROM menu_items WHERE menu_item_id IS NOT NULL GROUP BY menu_item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'ingredients' AS "table", 'not_null' AS rule, 'inventory_id' AS "column", CAST(inventory_id AS VARCHAR) AS key FROM ingredients WHERE inventory_id IS NULL
UNION ALL
SELECT 'ingredients' AS "table", 'not_null' AS rule, 'name' AS "column", CAST(inventory_id AS VARCHAR) AS key FROM ingredients WHERE name IS NULL
UNION ALL
SELECT 'ingredients', 'length', 'name', CAST(inventory_id AS VARCHAR) FROM ingredients WHERE length(name) > 255
UNION ALL
SELECT 'ingredients' AS "table", 'not_null' AS rule, 'quantity' AS "column", CAST(inventory_id AS VARCHAR) AS key FROM ingredients WHERE quantity IS NULL
UNION ALL
SELECT 'ingredients' AS "table", 'not_null' AS rule, 'unit' AS "column", CAST(inventory_id AS VARCHAR) AS key FROM ingredients WHERE unit IS NULL
UNION ALL
SELECT 'ingredients', 'enum', 'unit', CAST(inventory_id AS VARCHAR) FROM ingredients WHERE unit NOT IN ('kg', 'l', 'pcs')
UNION ALL
SELECT 'ingredients' AS "table", 'not_null' AS rule, 'price' AS "column", CAST(inventory_id AS VARCHAR) AS key FROM ingredients WHERE price IS NULL
UNION ALL
SELECT 'ingredients', 'primary_key', 'inventory_id', CAST(inventory_id AS VARCHAR) FROM ingredients WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'recipe_lines' AS "table", 'not_null' AS rule, 'recipe_line_id' AS "column", CAST(recipe_line_id AS VARCHAR) AS key FROM recipe_lines WHERE recipe_line_id IS NULL
UNION ALL
SELECT 'recipe_lines' AS "table", 'not_null' AS rule, 'menu_item_id' AS "column", CAST(recipe_line_id AS VARCHAR) AS key FROM recipe_lines WHERE menu_item_id IS NULL
UNION ALL
SELECT 'recipe_lines' AS "table", 'not_null' AS rule, 'inventory_id' AS "column", CAST(recipe_line_id AS VARCHAR) AS key FROM recipe_lines WHERE inventory_id IS NULL
UNION ALL
SELECT 'recipe_lines' AS "table", 'not_null' AS rule, 'quantity' AS "column", CAST(recipe_line_id AS VARCHAR) AS key FROM recipe_lines WHERE quantity IS NULL
UNION ALL
SELECT 'recipe_lines', 'primary_key', 'recipe_line_id', CAST(recipe_line_id AS VARCHAR) FROM recipe_lines WHERE recipe_line_id IS NOT NULL GROUP BY recipe_line_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'price_changes' AS "table", 'not_null' AS rule, 'price_id' AS "column", CAST(price_id AS VARCHAR) AS key FROM price_changes WHERE price_id IS NULL
UNION ALL
SELECT 'price_changes' AS "table", 'not_null' AS rule, 'menu_item_id' AS "column", CAST(price_id AS VARCHAR) AS key FROM price_changes WHERE menu_item_id IS NULL
UNION ALL
SELECT 'price_changes' AS "table", 'not_null' AS rule, 'old_price' AS "column", CAST(price_id AS VARCHAR) AS key FROM price_changes WHERE old_price IS NULL
UNION ALL
SELECT 'price_changes' AS "table", 'not_null' AS rule, 'new_price' AS "column", CAST(price_id AS VARCHAR) AS key FROM price_changes WHERE new_price IS NULL
UNION ALL
SELECT 'price_changes' AS "table", 'not_null' AS rule, 'changed_at' AS "column", CAST(price_id AS VARCHAR) AS key FROM price_changes WHERE changed_at IS NULL
UNION ALL
SELECT 'price_changes', 'primary_key', 'price_id', CAST(price_id AS VARCHAR) FROM price_changes WHERE price_id IS NOT NULL GROUP BY price_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'patrons' AS "table", 'not_null' AS rule, 'customer_id' AS "column", CAST(customer_id AS VARCHAR) AS key FROM patrons WHERE customer_id IS NULL
UNION ALL
SELECT 'patrons' AS "table", 'not_null' AS rule, 'name' AS "column", CAST(customer_id AS VARCHAR) AS key FROM patrons WHERE name IS NULL
UNION ALL
SELECT 'patrons', 'length', 'name', CAST(customer_id AS VARCHAR) FROM patrons WHERE length(name) > 255
UNION ALL
SELECT 'patrons' AS "table", 'not_null' AS rule, 'email' AS "column", CAST(customer_id AS VARCHAR) AS key FROM patrons WHERE email IS NULL
UNION ALL
SELECT 'patrons', 'length', 'email', CAST(customer_id AS VARCHAR) FROM patrons WHERE length(email) > 255
UNION ALL
SELECT 'patrons' AS "table", 'not_null' AS rule, 'phone' AS "column", CAST(customer_id AS VARCHAR) AS key FROM patrons WHERE phone IS NULL
UNION ALL
SELECT 'patrons', 'length', 'phone', CAST(customer_id AS VARCHAR) FROM patrons WHERE length(phone) > 20
UNION ALL
SELECT 'patrons', 'primary_key', 'customer_id', CAST(customer_id AS VARCHAR) FROM patrons WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'cafe_orders' AS "table", 'not_null' AS rule, 'order_id' AS "column", CAST(order_id AS VARCHAR) AS key FROM cafe_orders WHERE order_id IS NULL
UNION ALL
SELECT 'cafe_orders' AS "table", 'not_null' AS rule, 'status' AS "column", CAST(order_id AS VARCHAR) AS key FROM cafe_orders WHERE status IS NULL
UNION ALL
SELECT 'cafe_orders', 'enum', 'status', CAST(order_id AS VARCHAR) FROM cafe_orders WHERE status NOT IN ('open', 'completed', 'canceled')
UNION ALL
SELECT 'cafe_orders' AS "table", 'not_null' AS rule, 'total_amount' AS "column", CAST(order_id AS VARCHAR) AS key FROM cafe_orders WHERE total_amount IS NULL
UNION ALL
SELECT 'cafe_orders' AS "table", 'not_null' AS rule, 'created_at' AS "column", CAST(order_id AS VARCHAR) AS key FROM cafe_orders WHERE created_at IS NULL
UNION ALL
SELECT 'cafe_orders' AS "table", 'not_null' AS rule, 'updated_at' AS "column", CAST(order_id AS VARCHAR) AS key FROM cafe_orders WHERE updated_at IS NULL
UNION ALL
SELECT 'cafe_orders' AS "table", 'not_null' AS rule, 'customer_id' AS "column", CAST(order_id AS VARCHAR) AS key FROM cafe_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'cafe_orders', 'primary_key', 'order_id', CAST(order_id AS VARCHAR) FROM cafe_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_lines' AS "table", 'not_null' AS rule, 'order_item_id' AS "column", CAST(order_item_id AS VARCHAR) AS key FROM order_lines WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_lines' AS "table", 'not_null' AS rule, 'order_id' AS "column", CAST(order_item_id AS VARCHAR) AS key FROM order_lines WHERE order_id IS NULL
UNION ALL
SELECT 'order_lines' AS "table", 'not_null' AS rule, 'quantity' AS "column", CAST(order_item_id AS VARCHAR) AS key FROM order_lines WHERE quantity IS NULL
UNION ALL
SELECT 'order_lines' AS "table", 'not_null' AS rule, 'price' AS "column", CAST(order_item_id AS VARCHAR) AS key FROM order_lines WHERE price IS NULL
UNION ALL
SELECT 'order_lines' AS "table", 'not_null' AS rule, 'created_at' AS "column", CAST(order_item_id AS VARCHAR) AS key FROM order_lines WHERE created_at IS NULL
UNION ALL
SELECT 'order_lines', 'primary_key', 'order_item_id', CAST(order_item_id AS VARCHAR) FROM order_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'status_events' AS "table", 'not_null' AS rule, 'history_id' AS "column", CAST(history_id AS VARCHAR) AS key FROM status_events WHERE history_id IS NULL
UNION ALL
SELECT 'status_events' AS "table", 'not_null' AS rule, 'order_id' AS "column", CAST(history_id AS VARCHAR) AS key FROM status_events WHERE order_id IS NULL
UNION ALL
SELECT 'status_events' AS "table", 'not_null' AS rule, 'status' AS "column", CAST(history_id AS VARCHAR) AS key FROM status_events WHERE status IS NULL
UNION ALL
SELECT 'status_events', 'enum', 'status', CAST(history_id AS VARCHAR) FROM status_events WHERE status NOT IN ('open', 'completed', 'canceled')
UNION ALL
SELECT 'status_events' AS "table", 'not_null' AS rule, 'changed_at' AS "column", CAST(history_id AS VARCHAR) AS key FROM status_events WHERE changed_at IS NULL
UNION ALL
SELECT 'status_events', 'primary_key', 'history_id', CAST(history_id AS VARCHAR) FROM status_events WHERE history_id IS NOT NULL GROUP BY history_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'reservations' AS "table", 'not_null' AS rule, 'reservation_id' AS "column", CAST(reservation_id AS VARCHAR) AS key FROM reservations WHERE reservation_id IS NULL
UNION ALL
SELECT 'reservations' AS "table", 'not_null' AS rule, 'order_id' AS "column", CAST(reservation_id AS VARCHAR) AS key FROM reservations WHERE order_id IS NULL
UNION ALL
SELECT 'reservations' AS "table", 'not_null' AS rule, 'inventory_id' AS "column", CAST(reservation_id AS VARCHAR) AS key FROM reservations WHERE inventory_id IS NULL
UNION ALL
SELECT 'reservations' AS "table", 'not_null' AS rule, 'reserved_quantity' AS "column", CAST(reservation_id AS VARCHAR) AS key FROM reservations WHERE reserved_quantity IS NULL
UNION ALL
SELECT 'reservations' AS "table", 'not_null' AS rule, 'created_at' AS "column", CAST(reservation_id AS VARCHAR) AS key FROM reservations WHERE created_at IS NULL
UNION ALL
SELECT 'reservations', 'primary_key', 'reservation_id', CAST(reservation_id AS VARCHAR) FROM reservations WHERE reservation_id IS NOT NULL GROUP BY reservation_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_moves' AS "table", 'not_null' AS rule, 'transaction_id' AS "column", CAST(transaction_id AS VARCHAR) AS key FROM stock_moves WHERE transaction_id IS NULL
UNION ALL
SELECT 'stock_moves' AS "table", 'not_null' AS rule, 'inventory_id' AS "column", CAST(transaction_id AS VARCHAR) AS key FROM stock_moves WHERE inventory_id IS NULL
UNION ALL
SELECT 'stock_moves' AS "table", 'not_null' AS rule, 'change_amount' AS "column", CAST(transaction_id AS VARCHAR) AS key FROM stock_moves WHERE change_amount IS NULL
UNION ALL
SELECT 'stock_moves' AS "table", 'not_null' AS rule, 'transaction_type' AS "column", CAST(transaction_id AS VARCHAR) AS key FROM stock_moves WHERE transaction_type IS NULL
UNION ALL
SELECT 'stock_moves', 'enum', 'transaction_type', CAST(transaction_id AS VARCHAR) FROM stock_moves WHERE transaction_type NOT IN ('addition', 'consumption')
UNION ALL
SELECT 'stock_moves' AS "table", 'not_null' AS rule, 'occurred_at' AS "column", CAST(transaction_id AS VARCHAR) AS key FROM stock_moves WHERE occurred_at IS NULL
UNION ALL
SELECT 'stock_moves', 'primary_key', 'transaction_id', CAST(transaction_id AS VARCHAR) FROM stock_moves WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'patrons', 'unique', 'email', CAST(customer_id AS VARCHAR) FROM patrons WHERE email IN (SELECT email FROM patrons WHERE email IS NOT NULL GROUP BY email HAVING MIN(customer_id) <> MAX(customer_id))
UNION ALL
SELECT 'menu_items', 'unique', 'name', CAST(menu_item_id AS VARCHAR) FROM menu_items WHERE name IN (SELECT name FROM menu_items WHERE name IS NOT NULL GROUP BY name HAVING MIN(menu_item_id) <> MAX(menu_item_id))
UNION ALL
SELECT 'order_lines', 'unique', 'order_id,menu_item_id', CAST(l.order_item_id AS VARCHAR) FROM order_lines l JOIN (SELECT order_id, menu_item_id FROM order_lines WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL GROUP BY order_id, menu_item_id HAVING MIN(order_item_id) <> MAX(order_item_id)) d ON d.order_id = l.order_id AND d.menu_item_id = l.menu_item_id
UNION ALL
SELECT 'cafe_orders', 'foreign_key', 'customer_id', CAST(order_id AS VARCHAR) FROM cafe_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patrons WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'foreign_key', 'order_id', CAST(order_item_id AS VARCHAR) FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cafe_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'foreign_key', 'menu_item_id', CAST(order_item_id AS VARCHAR) FROM order_lines WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT menu_item_id FROM menu_items WHERE menu_item_id IS NOT NULL)
UNION ALL
SELECT 'status_events', 'foreign_key', 'order_id', CAST(history_id AS VARCHAR) FROM status_events WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cafe_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'price_changes', 'foreign_key', 'menu_item_id', CAST(price_id AS VARCHAR) FROM price_changes WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT menu_item_id FROM menu_items WHERE menu_item_id IS NOT NULL)
UNION ALL
SELECT 'recipe_lines', 'foreign_key', 'menu_item_id', CAST(recipe_line_id AS VARCHAR) FROM recipe_lines WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT menu_item_id FROM menu_items WHERE menu_item_id IS NOT NULL)
UNION ALL
SELECT 'recipe_lines', 'foreign_key', 'inventory_id', CAST(recipe_line_id AS VARCHAR) FROM recipe_lines WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM ingredients WHERE inventory_id IS NOT NULL)
UNION ALL
SELECT 'reservations', 'foreign_key', 'order_id', CAST(reservation_id AS VARCHAR) FROM reservations WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cafe_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'reservations', 'foreign_key', 'inventory_id', CAST(reservation_id AS VARCHAR) FROM reservations WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM ingredients WHERE inventory_id IS NOT NULL)
UNION ALL
SELECT 'stock_moves', 'foreign_key', 'inventory_id', CAST(transaction_id AS VARCHAR) FROM stock_moves WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM ingredients WHERE inventory_id IS NOT NULL)
)
