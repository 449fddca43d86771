-- All-time net per existing customer.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.customer_name, CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS total_revenue
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
