WITH comps AS (
  SELECT r.recipe_line_id, r.menu_item_id AS product_id, r.inventory_id AS component_id,
         i.name AS component_name, r.quantity AS required_qty
  FROM recipe_lines r JOIN ingredients i ON i.inventory_id = r.inventory_id
), nested AS (
  SELECT product_id,
         list({'recipe_line_id': recipe_line_id, 'component_id': component_id,
               'component_name': component_name, 'required_qty': required_qty}
              ORDER BY recipe_line_id) AS components
  FROM comps GROUP BY product_id
)
SELECT m.menu_item_id AS product_id, m.name AS title, m.description AS details,
       m.price AS unit_price, m.size AS size_label, m.category AS "group", m.tags AS labels,
       COALESCE(m.metadata, '{}') AS extras, COALESCE(n.components, []) AS components
FROM menu_items m LEFT JOIN nested n ON n.product_id = m.menu_item_id
WHERE m.menu_item_id IN (
  SELECT TRY_CAST(trim(target_id) AS BIGINT) FROM api_requests
  WHERE route LIKE '%/menu/{id}%' AND regexp_matches(trim(target_id), '^[+-]?[0-9]+$'))
