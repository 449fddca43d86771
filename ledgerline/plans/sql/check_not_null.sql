-- Distinct rows with NULL in each required column.
SELECT 'dim_regions' AS table_name, 'not_null:region_id' AS rule, CAST(COUNT(*) FILTER (WHERE region_id IS NULL) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_regions' AS table_name, 'not_null:country' AS rule, CAST(COUNT(*) FILTER (WHERE country IS NULL) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_regions' AS table_name, 'not_null:region_name' AS rule, CAST(COUNT(*) FILTER (WHERE region_name IS NULL) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_regions' AS table_name, 'not_null:territory' AS rule, CAST(COUNT(*) FILTER (WHERE territory IS NULL) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_categories' AS table_name, 'not_null:category_id' AS rule, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS violations FROM dim_categories
UNION ALL
SELECT 'dim_categories' AS table_name, 'not_null:category_name' AS rule, CAST(COUNT(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS violations FROM dim_categories
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'not_null:sales_rep_id' AS rule, CAST(COUNT(*) FILTER (WHERE sales_rep_id IS NULL) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'not_null:employee_code' AS rule, CAST(COUNT(*) FILTER (WHERE employee_code IS NULL) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'not_null:full_name' AS rule, CAST(COUNT(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'not_null:region_id' AS rule, CAST(COUNT(*) FILTER (WHERE region_id IS NULL) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'not_null:hire_date' AS rule, CAST(COUNT(*) FILTER (WHERE hire_date IS NULL) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:customer_code' AS rule, CAST(COUNT(*) FILTER (WHERE customer_code IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:customer_name' AS rule, CAST(COUNT(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:region_id' AS rule, CAST(COUNT(*) FILTER (WHERE region_id IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:credit_limit' AS rule, CAST(COUNT(*) FILTER (WHERE credit_limit IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null:tier' AS rule, CAST(COUNT(*) FILTER (WHERE tier IS NULL) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:product_id' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:sku' AS rule, CAST(COUNT(*) FILTER (WHERE sku IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:product_name' AS rule, CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:category_id' AS rule, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:unit_cost' AS rule, CAST(COUNT(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'not_null:list_price' AS rule, CAST(COUNT(*) FILTER (WHERE list_price IS NULL) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'not_null:order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM fact_sales_orders
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'not_null:customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM fact_sales_orders
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'not_null:sales_rep_id' AS rule, CAST(COUNT(*) FILTER (WHERE sales_rep_id IS NULL) AS BIGINT) AS violations FROM fact_sales_orders
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'not_null:order_date' AS rule, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS violations FROM fact_sales_orders
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'not_null:order_date_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_date_id IS NULL) AS BIGINT) AS violations FROM fact_sales_orders
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'not_null:line_item_id' AS rule, CAST(COUNT(*) FILTER (WHERE line_item_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'not_null:order_id' AS rule, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'not_null:product_id' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'not_null:quantity' AS rule, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'not_null:unit_price' AS rule, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_returns' AS table_name, 'not_null:return_id' AS rule, CAST(COUNT(*) FILTER (WHERE return_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'fact_returns' AS table_name, 'not_null:line_item_id' AS rule, CAST(COUNT(*) FILTER (WHERE line_item_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'fact_returns' AS table_name, 'not_null:return_date' AS rule, CAST(COUNT(*) FILTER (WHERE return_date IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'fact_returns' AS table_name, 'not_null:return_date_id' AS rule, CAST(COUNT(*) FILTER (WHERE return_date_id IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'fact_returns' AS table_name, 'not_null:quantity' AS rule, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'fact_quotas' AS table_name, 'not_null:quota_id' AS rule, CAST(COUNT(*) FILTER (WHERE quota_id IS NULL) AS BIGINT) AS violations FROM fact_quotas
UNION ALL
SELECT 'fact_quotas' AS table_name, 'not_null:sales_rep_id' AS rule, CAST(COUNT(*) FILTER (WHERE sales_rep_id IS NULL) AS BIGINT) AS violations FROM fact_quotas
UNION ALL
SELECT 'fact_quotas' AS table_name, 'not_null:period_start' AS rule, CAST(COUNT(*) FILTER (WHERE period_start IS NULL) AS BIGINT) AS violations FROM fact_quotas
UNION ALL
SELECT 'fact_quotas' AS table_name, 'not_null:period_end' AS rule, CAST(COUNT(*) FILTER (WHERE period_end IS NULL) AS BIGINT) AS violations FROM fact_quotas
UNION ALL
SELECT 'fact_quotas' AS table_name, 'not_null:quota_amount' AS rule, CAST(COUNT(*) FILTER (WHERE quota_amount IS NULL) AS BIGINT) AS violations FROM fact_quotas
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'not_null:assignment_id' AS rule, CAST(COUNT(*) FILTER (WHERE assignment_id IS NULL) AS BIGINT) AS violations FROM rep_customer_assignments
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'not_null:sales_rep_id' AS rule, CAST(COUNT(*) FILTER (WHERE sales_rep_id IS NULL) AS BIGINT) AS violations FROM rep_customer_assignments
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'not_null:customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM rep_customer_assignments
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'not_null:start_date' AS rule, CAST(COUNT(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS violations FROM rep_customer_assignments
UNION ALL
SELECT 'product_promotions' AS table_name, 'not_null:promotion_id' AS rule, CAST(COUNT(*) FILTER (WHERE promotion_id IS NULL) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'product_promotions' AS table_name, 'not_null:product_id' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'product_promotions' AS table_name, 'not_null:promotion_name' AS rule, CAST(COUNT(*) FILTER (WHERE promotion_name IS NULL) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'product_promotions' AS table_name, 'not_null:discount_rate' AS rule, CAST(COUNT(*) FILTER (WHERE discount_rate IS NULL) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'product_promotions' AS table_name, 'not_null:start_date' AS rule, CAST(COUNT(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'product_promotions' AS table_name, 'not_null:end_date' AS rule, CAST(COUNT(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS violations FROM product_promotions
