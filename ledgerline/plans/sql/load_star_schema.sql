-- Rows written per curated table; dim_date spans whole years of order, ship and return dates.
WITH c AS (SELECT 'dim_regions' AS t, COUNT(*) AS n FROM dim_regions
  UNION ALL SELECT 'dim_categories', COUNT(*) FROM dim_categories
  UNION ALL SELECT 'dim_sales_reps', COUNT(*) FROM dim_sales_reps
  UNION ALL SELECT 'dim_customers', COUNT(*) FROM dim_customers
  UNION ALL SELECT 'dim_products', COUNT(*) FROM dim_products
  UNION ALL SELECT 'fact_sales_orders', COUNT(*) FROM fact_sales_orders
  UNION ALL SELECT 'fact_order_line_items', COUNT(*) FROM (SELECT DISTINCT * FROM fact_order_line_items)
  UNION ALL SELECT 'fact_returns', COUNT(*) FROM (SELECT DISTINCT * FROM fact_returns)
  UNION ALL SELECT 'fact_quotas', COUNT(*) FROM fact_quotas
  UNION ALL SELECT 'rep_customer_assignments', COUNT(*) FROM rep_customer_assignments
  UNION ALL SELECT 'product_promotions', COUNT(*) FROM product_promotions
  UNION ALL SELECT 'dim_date', date_diff('day',
      make_date(CAST(year(least((SELECT MIN(order_date) FROM fact_sales_orders), (SELECT MIN(shipping_date) FROM fact_sales_orders), (SELECT MIN(return_date) FROM fact_returns))) AS INTEGER), 1, 1),
      make_date(CAST(year(greatest((SELECT MAX(order_date) FROM fact_sales_orders), (SELECT MAX(shipping_date) FROM fact_sales_orders), (SELECT MAX(return_date) FROM fact_returns))) AS INTEGER), 12, 31)) + 1)
SELECT t AS table_name, CAST(n AS BIGINT) AS row_count FROM c
