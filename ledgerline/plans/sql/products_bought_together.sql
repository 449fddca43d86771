-- Every two products of an existing order, with the orders that hold both and each.
WITH held AS (
  SELECT DISTINCT l.order_id, l.product_id FROM fact_order_line_items l JOIN fact_sales_orders o ON o.order_id = l.order_id
),
each_one AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, together AS orders_together, a.n AS orders_a, b.n AS orders_b,
       together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each_one a ON a.product_id = product_a JOIN each_one b ON b.product_id = product_b
