-- Final state of the line stream: net and distinct lines per order day and customer country.
SELECT o.order_date, r.country,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT * FROM fact_order_line_items) l
JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_regions r ON c.region_id = r.region_id
GROUP BY 1, 2
