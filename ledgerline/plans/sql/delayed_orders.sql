-- Orders of Belgian customers shipped more than 14 days after ordering.
SELECT CAST(o.order_id AS BIGINT) AS order_id, o.order_date, o.shipping_date
FROM fact_sales_orders o
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_regions r ON c.region_id = r.region_id
WHERE r.country = 'Belgium' AND date_diff('day', o.order_date, o.shipping_date) > 14
