-- Customers by first-order month and the number ordering in each later month.
WITH active AS (
  SELECT DISTINCT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month
  FROM fact_sales_orders o WHERE o.customer_id IN (SELECT customer_id FROM dim_customers)
),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1),
counts AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month) AS months_since, COUNT(*) AS active_customers
  FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT c.cohort_month, CAST(c.months_since AS INTEGER) AS months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(c.active_customers AS BIGINT) AS active_customers,
       100.0 * CAST(c.active_customers AS DOUBLE) / NULLIF(CAST(s.cohort_size AS DOUBLE), 0) AS retention_pct
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month
