-- Net per distinct order per customer region and month of year.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(c.region_id AS BIGINT) AS region_id, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DOUBLE)
         / NULLIF(CAST(COUNT(DISTINCT o.order_id) AS DOUBLE), 0) AS avg_order_value
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
