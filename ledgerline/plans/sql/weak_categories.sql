-- Categories with mean line margin below 50 or return rate above 10, on (line, return) pairs.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items), rets AS (SELECT DISTINCT * FROM fact_returns),
x AS (
  SELECT p.category_id,
         100.0 * CAST(l.unit_price - p.unit_cost AS DOUBLE) / NULLIF(CAST(l.unit_price AS DOUBLE), 0) AS margin,
         l.quantity AS sold, COALESCE(r.quantity, 0) AS returned
  FROM lines l JOIN dim_products p ON l.product_id = p.product_id
  LEFT JOIN rets r ON r.line_item_id = l.line_item_id
),
g AS (
  SELECT category_id, AVG(margin) AS avg_margin,
         100.0 * CAST(SUM(returned) AS DOUBLE) / NULLIF(CAST(SUM(sold) AS DOUBLE), 0) AS return_rate
  FROM x GROUP BY 1
)
SELECT CAST(category_id AS BIGINT) AS category_id, avg_margin, return_rate
FROM g WHERE avg_margin < 50 OR return_rate > 10
