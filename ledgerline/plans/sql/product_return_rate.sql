-- Returned over sold units per product name, on (line, return) pairs.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items), rets AS (SELECT DISTINCT * FROM fact_returns)
SELECT p.product_name,
       100.0 * CAST(SUM(COALESCE(r.quantity, 0)) AS DOUBLE) / NULLIF(CAST(SUM(l.quantity) AS DOUBLE), 0) AS return_rate
FROM lines l JOIN dim_products p ON l.product_id = p.product_id
LEFT JOIN rets r ON r.line_item_id = l.line_item_id
GROUP BY 1
