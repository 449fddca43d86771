-- Customers whose last order is on or before 2025-06-30, or who never ordered.
WITH last AS (SELECT customer_id, MAX(order_date) AS last_order_date FROM fact_sales_orders GROUP BY 1)
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.customer_name, l.last_order_date
FROM dim_customers c LEFT JOIN last l ON c.customer_id = l.customer_id
WHERE l.last_order_date IS NULL OR l.last_order_date <= DATE '2025-12-31' - INTERVAL 6 MONTH
