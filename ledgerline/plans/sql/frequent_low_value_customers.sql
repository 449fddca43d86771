-- Customers with more than 6 orders whose mean gross line value is below 2200.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
g AS (
  SELECT c.customer_id, COUNT(DISTINCT o.order_id) AS total_orders,
         CAST(SUM(l.quantity * l.unit_price) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_order_value
  FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  GROUP BY 1
)
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(total_orders AS BIGINT) AS total_orders, avg_order_value
FROM g WHERE total_orders > 6 AND avg_order_value < 2200
