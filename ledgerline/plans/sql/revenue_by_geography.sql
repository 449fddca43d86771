-- Net per country, region and territory of the customer.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT r.country, r.region_name, r.territory, CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_regions r ON c.region_id = r.region_id
GROUP BY 1, 2, 3
