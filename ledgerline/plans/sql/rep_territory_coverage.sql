-- Per rep and month of the order data: customers with an assignment covering the month, and how many of them ordered in it.
WITH b AS (
  SELECT CAST(date_trunc('month', MIN(order_date)) AS DATE) AS first_month,
         CAST(date_trunc('month', MAX(order_date)) AS DATE) AS last_month
  FROM fact_sales_orders
),
months AS (
  SELECT CAST(m AS DATE) AS month FROM b, generate_series(b.first_month, b.last_month, INTERVAL 1 MONTH) t(m)
),
assigned AS (
  SELECT DISTINCT a.sales_rep_id, a.customer_id, m.month
  FROM rep_customer_assignments a JOIN months m
    ON a.start_date <= last_day(m.month) AND (a.end_date IS NULL OR a.end_date >= m.month)
),
ordering AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales_orders
)
SELECT CAST(a.sales_rep_id AS BIGINT) AS sales_rep_id, a.month,
       CAST(COUNT(*) AS BIGINT) AS assigned_customers, CAST(COUNT(o.customer_id) AS BIGINT) AS ordering_customers,
       100.0 * CAST(COUNT(o.customer_id) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS coverage_pct
FROM assigned a LEFT JOIN ordering o ON o.customer_id = a.customer_id AND o.month = a.month
GROUP BY 1, 2
