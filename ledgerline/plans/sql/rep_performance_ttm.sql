-- Trailing-year activity per existing rep, orders dated on or after 2024-12-31.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
g AS (
  SELECT s.sales_rep_id, s.employee_code, s.full_name AS sales_rep_name,
         COUNT(DISTINCT o.order_id) AS order_count, COUNT(DISTINCT o.customer_id) AS distinct_customers,
         SUM(l.quantity * l.unit_price * (1 - l.discount)) AS net_revenue
  FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  WHERE o.order_date >= DATE '2025-12-31' - INTERVAL 12 MONTH
  GROUP BY 1, 2, 3
)
SELECT CAST(sales_rep_id AS BIGINT) AS sales_rep_id, employee_code, sales_rep_name, CAST(order_count AS BIGINT) AS order_count,
       CAST(distinct_customers AS BIGINT) AS distinct_customers, CAST(net_revenue AS DECIMAL(38,4)) AS net_revenue,
       CAST(net_revenue AS DOUBLE) / NULLIF(CAST(order_count AS DOUBLE), 0) AS avg_order_value
FROM g
