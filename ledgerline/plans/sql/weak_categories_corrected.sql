-- Categories with mean line margin below 50 or return rate above 10, each line once.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items), rets AS (SELECT DISTINCT * FROM fact_returns),
per_line AS (SELECT line_item_id, SUM(quantity) AS returned FROM rets GROUP BY 1),
g AS (
  SELECT p.category_id,
         AVG(100.0 * CAST(l.unit_price - p.unit_cost AS DOUBLE) / NULLIF(CAST(l.unit_price AS DOUBLE), 0)) AS avg_margin,
         100.0 * CAST(SUM(COALESCE(pl.returned, 0)) AS DOUBLE) / NULLIF(CAST(SUM(l.quantity) AS DOUBLE), 0) AS return_rate
  FROM lines l JOIN dim_products p ON l.product_id = p.product_id
  LEFT JOIN per_line pl ON pl.line_item_id = l.line_item_id
  GROUP BY 1
)
SELECT CAST(category_id AS BIGINT) AS category_id, avg_margin, return_rate
FROM g WHERE avg_margin < 50 OR return_rate > 10
