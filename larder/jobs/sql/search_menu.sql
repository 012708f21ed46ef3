SELECT menu_item_id AS id, name, description, price
FROM menu_items
WHERE (name ILIKE '%an%' OR description ILIKE '%an%') AND price >= 5 AND price <= 60
