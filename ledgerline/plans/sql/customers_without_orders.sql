-- Customers who never placed an order, with their region.
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.customer_code, c.customer_name, c.tier, c.credit_limit,
       r.country, r.region_name
FROM dim_customers c LEFT JOIN dim_regions r ON c.region_id = r.region_id
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_orders o WHERE o.customer_id = c.customer_id)
