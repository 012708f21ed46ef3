WITH free AS (
  SELECT i.inventory_id, greatest(i.quantity - coalesce(sum(r.reserved_quantity), 0), 0) AS stock
  FROM ingredients i LEFT JOIN reservations r ON r.inventory_id = i.inventory_id
  GROUP BY i.inventory_id, i.quantity),
need AS (SELECT menu_item_id, inventory_id, sum(quantity) AS need FROM recipe_lines GROUP BY ALL),
ranked AS (
  SELECT n.menu_item_id, f.inventory_id,
         CAST(f.stock * 10000 AS HUGEINT) // CAST(n.need * 10000 AS HUGEINT) AS portions
  FROM need n JOIN free f ON f.inventory_id = n.inventory_id WHERE n.need > 0
  QUALIFY row_number() OVER (PARTITION BY n.menu_item_id ORDER BY portions, f.inventory_id) = 1)
SELECT m.menu_item_id, m.name, CAST(r.portions AS BIGINT) AS portions, r.inventory_id AS limiting_id
FROM menu_items m LEFT JOIN ranked r ON r.menu_item_id = m.menu_item_id
