-- Monthly net per country, regions summed first, against the previous present month.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
base AS (
  SELECT l.line_item_id, o.order_id, o.order_date, c.customer_id, r.country, r.region_name,
         p.product_id, k.category_name, l.quantity,
         l.quantity * l.unit_price * (1 - l.discount) AS net_price,
         l.quantity * p.unit_cost AS total_cost
  FROM lines l
  JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_regions r ON c.region_id = r.region_id
  JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  JOIN dim_products p ON l.product_id = p.product_id
  JOIN dim_categories k ON p.category_id = k.category_id
),
s1 AS (
  SELECT country, region_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
         SUM(net_price) AS total_revenue, SUM(total_cost) AS total_cost,
         COUNT(DISTINCT order_id) AS order_count
  FROM base GROUP BY 1, 2, 3
),
c AS (SELECT country, month, SUM(total_revenue) AS total_revenue, SUM(order_count) AS order_count FROM s1 GROUP BY 1, 2),
t AS (SELECT *, LAG(total_revenue) OVER (PARTITION BY country ORDER BY month) AS prev FROM c)
SELECT country, month, CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue, CAST(order_count AS BIGINT) AS order_count,
       CAST(total_revenue AS DOUBLE) / NULLIF(CAST(order_count AS DOUBLE), 0) AS avg_order_value,
       CAST(prev AS DECIMAL(38,4)) AS prev_month_revenue,
       100.0 * CAST(total_revenue - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) AS mom_change_pct
FROM t
