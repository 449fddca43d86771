-- Change of net revenue from 2024 to 2025 per country and category, split into volume, price, new and lost products.
WITH sold AS (
  SELECT r.country, p.product_id, p.category_id,
         SUM(l.quantity) FILTER (year(o.order_date) = 2024) AS u0,
         SUM(l.quantity) FILTER (year(o.order_date) = 2025) AS u1,
         COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)) FILTER (year(o.order_date) = 2024), 0) AS n0,
         COALESCE(SUM(l.quantity * l.unit_price * (1 - l.discount)) FILTER (year(o.order_date) = 2025), 0) AS n1
  FROM (SELECT DISTINCT * FROM fact_order_line_items) l
  JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_regions r ON c.region_id = r.region_id
  JOIN dim_products p ON l.product_id = p.product_id
  WHERE l.quantity > 0 AND l.discount IS NOT NULL AND year(o.order_date) IN (2024, 2025)
  GROUP BY 1, 2, 3
)
SELECT country, CAST(category_id AS BIGINT) AS category_id,
       CAST(SUM(n0) AS DECIMAL(38,4)) AS revenue_from,
       CAST(SUM(n1) AS DECIMAL(38,4)) AS revenue_to,
       CAST(COALESCE(ROUND(SUM(CAST(CAST(n0 AS DOUBLE) * u1 / u0 - CAST(n0 AS DOUBLE) AS DECIMAL(38,10))), 4), 0) AS DOUBLE) AS volume_effect,
       CAST(COALESCE(ROUND(SUM(CASE WHEN u1 > 0 THEN CAST(CAST(n1 AS DOUBLE) - CAST(n0 AS DOUBLE) * u1 / u0 AS DECIMAL(38,10)) END), 4), 0) AS DOUBLE) AS price_effect,
       CAST(COALESCE(SUM(n1) FILTER (u0 IS NULL), 0) AS DECIMAL(38,4)) AS new_products,
       CAST(COALESCE(-SUM(n0) FILTER (u1 IS NULL), 0) AS DECIMAL(38,4)) AS lost_products
FROM sold
GROUP BY 1, 2
