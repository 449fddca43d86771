-- Monthly net per country against the previous present month, change as a fraction.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
cm AS (
  SELECT r.country, year(o.order_date) AS year, month(o.order_date) AS month, SUM(l.quantity * l.unit_price * (1 - l.discount)) AS revenue
  FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_regions r ON c.region_id = r.region_id
  GROUP BY 1, 2, 3
),
t AS (SELECT *, LAG(revenue) OVER (PARTITION BY country ORDER BY year, month) AS prev FROM cm)
SELECT country, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(prev AS DECIMAL(38,4)) AS prev_revenue, CAST(revenue - prev AS DECIMAL(38,4)) AS change,
       CAST(revenue - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) AS pct_change
FROM t
