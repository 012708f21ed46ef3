WITH named AS (
  SELECT DISTINCT TRY_CAST(target_id AS BIGINT) AS menu_item_id FROM api_requests
  WHERE route = 'DELETE /menu/{id}' AND regexp_matches(target_id, '^[+-]?[0-9]+$')
), gone AS (SELECT menu_item_id FROM named WHERE menu_item_id IN (SELECT menu_item_id FROM menu_items))
SELECT g.menu_item_id,
       (SELECT COUNT(DISTINCT r.recipe_line_id) FROM recipe_lines r WHERE r.menu_item_id = g.menu_item_id) AS recipe_lines_removed,
       (SELECT COUNT(DISTINCT p.price_id) FROM price_changes p WHERE p.menu_item_id = g.menu_item_id) AS price_changes_removed,
       (SELECT COUNT(DISTINCT l.order_item_id) FROM order_lines l WHERE l.menu_item_id = g.menu_item_id) AS lines_detached
FROM gone g
