WITH moves AS (SELECT DISTINCT ON (transaction_id) * FROM stock_moves),
spans AS (
  SELECT *, sum(abs(change_amount)) OVER (PARTITION BY inventory_id, change_amount > 0
                                          ORDER BY occurred_at, transaction_id) AS upto
  FROM moves WHERE change_amount <> 0),
taken AS (
  SELECT d.transaction_id, d.inventory_id, d.change_amount AS delivered, min(u.occurred_at) AS used_from,
         max(u.occurred_at) AS used_until,
         coalesce(sum(least(d.upto, u.upto) - greatest(d.upto - d.change_amount, u.upto + u.change_amount))
                  FILTER (u.transaction_id IS NOT NULL), 0) AS used
  FROM spans d LEFT JOIN spans u ON u.inventory_id = d.inventory_id AND u.change_amount < 0
       AND u.upto > d.upto - d.change_amount AND u.upto + u.change_amount < d.upto
  WHERE d.change_amount > 0 GROUP BY ALL),
needs AS (
  SELECT DISTINCT r.inventory_id, o.order_id, o.customer_id, o.updated_at
  FROM cafe_orders o JOIN order_lines l USING (order_id) JOIN recipe_lines r USING (menu_item_id)
  WHERE o.status = 'completed')
SELECT t.transaction_id, t.inventory_id, delivered, used, used_from, used_until,
       count(DISTINCT n.order_id) AS orders, count(DISTINCT n.customer_id) AS customers
FROM taken t LEFT JOIN needs n ON n.inventory_id = t.inventory_id AND n.updated_at BETWEEN used_from AND used_until
GROUP BY ALL
