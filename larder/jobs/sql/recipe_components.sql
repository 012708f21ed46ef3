SELECT r.recipe_line_id, r.menu_item_id AS product_id, r.inventory_id AS component_id,
       i.name AS component_name, r.quantity AS required_qty
FROM recipe_lines r JOIN ingredients i ON i.inventory_id = r.inventory_id
