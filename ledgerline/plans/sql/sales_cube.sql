-- Every subtotal of the base sales rows by year, country, category and tier.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
base AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, r.country, k.category_name, c.tier, o.order_id, c.customer_id, l.quantity,
         l.quantity * l.unit_price * (1 - l.discount) AS net_price,
         l.quantity * p.unit_cost AS total_cost
  FROM lines l
  JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_regions r ON c.region_id = r.region_id
  JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  JOIN dim_products p ON l.product_id = p.product_id
  JOIN dim_categories k ON p.category_id = k.category_id
)
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(category_name) = 0 THEN 'category_name' END,
                 CASE WHEN GROUPING(tier) = 0 THEN 'tier' END) AS level,
       year, country, category_name, tier,
       CAST(SUM(net_price) AS DECIMAL(38,4)) AS total_revenue,
       CAST(SUM(total_cost) AS DECIMAL(38,2)) AS total_cost,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM base
GROUP BY CUBE (year, country, category_name, tier)
