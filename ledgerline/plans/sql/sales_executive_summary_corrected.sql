-- Region-month summary with the quarter's company quota counted once.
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
qq AS (SELECT year(period_start) AS y, quarter(period_start) AS q, SUM(quota_amount) AS total_quota FROM fact_quotas GROUP BY 1, 2)
SELECT s1.country, s1.region_name, s1.month, CAST(s1.total_revenue AS DECIMAL(38,4)) AS total_revenue,
       CAST(s1.total_revenue - s1.total_cost AS DECIMAL(38,4)) AS gross_margin,
       CAST(s1.order_count AS BIGINT) AS order_count,
       CAST(s1.total_revenue AS DOUBLE) / NULLIF(CAST(s1.order_count AS DOUBLE), 0) AS avg_order_value,
       CAST(qq.total_quota AS DECIMAL(38,2)) AS total_quota,
       100.0 * CAST(s1.total_revenue AS DOUBLE) / NULLIF(CAST(qq.total_quota AS DOUBLE), 0) AS quota_attainment_pct
FROM s1 LEFT JOIN qq ON year(s1.month) = qq.y AND quarter(s1.month) = qq.q
