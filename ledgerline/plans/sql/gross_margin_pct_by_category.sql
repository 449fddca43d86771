-- 100 x margin / net per category at current product cost.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
x AS (
  SELECT p.category_id, l.quantity * l.unit_price * (1 - l.discount) AS net, l.quantity * p.unit_cost AS cost
  FROM lines l JOIN dim_products p ON l.product_id = p.product_id
)
SELECT CAST(category_id AS BIGINT) AS category_id,
       100.0 * CAST(SUM(net - cost) AS DOUBLE) / NULLIF(CAST(SUM(net) AS DOUBLE), 0) AS gross_margin_percent
FROM x GROUP BY 1
