-- Distinct child rows whose non-NULL reference finds no parent (calendar 2021-2026).
SELECT 'dim_sales_reps' AS table_name, 'fk:region_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM dim_sales_reps c WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_regions p WHERE p.region_id = c.region_id)
UNION ALL
SELECT 'dim_customers' AS table_name, 'fk:region_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM dim_customers c WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_regions p WHERE p.region_id = c.region_id)
UNION ALL
SELECT 'dim_categories' AS table_name, 'fk:parent_category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM dim_categories c WHERE c.parent_category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_categories p WHERE p.category_id = c.parent_category_id)
UNION ALL
SELECT 'dim_products' AS table_name, 'fk:category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM dim_products c WHERE c.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_categories p WHERE p.category_id = c.category_id)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'fk:customer_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_sales_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'fk:sales_rep_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_sales_orders c WHERE c.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_reps p WHERE p.sales_rep_id = c.sales_rep_id)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'fk:order_date_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_sales_orders c WHERE c.order_date_id IS NOT NULL AND order_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'fk:order_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM (SELECT DISTINCT * FROM fact_order_line_items) c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sales_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'fk:product_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM (SELECT DISTINCT * FROM fact_order_line_items) c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'fact_returns' AS table_name, 'fk:line_item_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM (SELECT DISTINCT * FROM fact_returns) c WHERE c.line_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_order_line_items p WHERE p.line_item_id = c.line_item_id)
UNION ALL
SELECT 'fact_returns' AS table_name, 'fk:return_date_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM (SELECT DISTINCT * FROM fact_returns) c WHERE c.return_date_id IS NOT NULL AND return_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'fact_quotas' AS table_name, 'fk:sales_rep_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_quotas c WHERE c.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_reps p WHERE p.sales_rep_id = c.sales_rep_id)
UNION ALL
SELECT 'fact_quotas' AS table_name, 'fk:period_start_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_quotas c WHERE c.period_start_id IS NOT NULL AND period_start_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'fact_quotas' AS table_name, 'fk:period_end_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM fact_quotas c WHERE c.period_end_id IS NOT NULL AND period_end_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'fk:sales_rep_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM rep_customer_assignments c WHERE c.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_reps p WHERE p.sales_rep_id = c.sales_rep_id)
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'fk:customer_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM rep_customer_assignments c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'product_promotions' AS table_name, 'fk:product_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM product_promotions c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'product_promotions' AS table_name, 'fk:start_date_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM product_promotions c WHERE c.start_date_id IS NOT NULL AND start_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'product_promotions' AS table_name, 'fk:end_date_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
FROM product_promotions c WHERE c.end_date_id IS NOT NULL AND end_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
