-- Top ten product names by all-time net.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT p.product_name, CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS total_revenue
FROM lines l JOIN dim_products p ON l.product_id = p.product_id
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, product_name
LIMIT 10
