-- Returned over sold units per product name, each line once.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items), rets AS (SELECT DISTINCT * FROM fact_returns),
per_line AS (SELECT line_item_id, SUM(quantity) AS returned FROM rets GROUP BY 1)
SELECT p.product_name,
       100.0 * CAST(SUM(COALESCE(pl.returned, 0)) AS DOUBLE) / NULLIF(CAST(SUM(l.quantity) AS DOUBLE), 0) AS return_rate
FROM lines l JOIN dim_products p ON l.product_id = p.product_id
LEFT JOIN per_line pl ON pl.line_item_id = l.line_item_id
GROUP BY 1
