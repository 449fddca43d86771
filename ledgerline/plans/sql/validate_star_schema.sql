-- All uniqueness, reference, required-column and domain checks in one report.
SELECT 'dim_regions' AS table_name, 'unique:region_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_regions WHERE region_id IS NOT NULL GROUP BY region_id)
UNION ALL
SELECT 'dim_categories' AS table_name, 'unique:category_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_categories WHERE category_id IS NOT NULL GROUP BY category_id)
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'unique:sales_rep_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_sales_reps WHERE sales_rep_id IS NOT NULL GROUP BY sales_rep_id)
UNION ALL
SELECT 'dim_customers' AS table_name, 'unique:customer_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL
SELECT 'dim_products' AS table_name, 'unique:product_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'unique:order_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM fact_sales_orders WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'unique:line_item_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM fact_order_line_items WHERE line_item_id IS NOT NULL GROUP BY line_item_id)
UNION ALL
SELECT 'fact_returns' AS table_name, 'unique:return_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM fact_returns WHERE return_id IS NOT NULL GROUP BY return_id)
UNION ALL
SELECT 'fact_quotas' AS table_name, 'unique:quota_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM fact_quotas WHERE quota_id IS NOT NULL GROUP BY quota_id)
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, 'unique:assignment_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM rep_customer_assignments WHERE assignment_id IS NOT NULL GROUP BY assignment_id)
UNION ALL
SELECT 'product_promotions' AS table_name, 'unique:promotion_id' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM product_promotions WHERE promotion_id IS NOT NULL GROUP BY promotion_id)
UNION ALL
SELECT 'dim_regions' AS table_name, 'unique:country,region_name,territory' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_regions WHERE country IS NOT NULL AND region_name IS NOT NULL AND territory IS NOT NULL GROUP BY country, region_name, territory)
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'unique:employee_code' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_sales_reps WHERE employee_code IS NOT NULL GROUP BY employee_code)
UNION ALL
SELECT 'dim_customers' AS table_name, 'unique:customer_code' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_customers WHERE customer_code IS NOT NULL GROUP BY customer_code)
UNION ALL
SELECT 'dim_products' AS table_name, 'unique:sku' AS rule, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM dim_products WHERE sku IS NOT NULL GROUP BY sku)
UNION ALL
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
UNION ALL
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
UNION ALL
SELECT 'dim_customers' AS table_name, 'domain:credit_limit' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (credit_limit >= 0)) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'domain:tier' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (tier IN ('Gold', 'Silver', 'Bronze'))) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'domain:unit_cost' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (unit_cost > 0)) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'domain:list_price' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (list_price > 0)) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'domain:quantity' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (quantity > 0)) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'domain:unit_price' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (unit_price > 0)) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, 'domain:discount' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (discount BETWEEN 0 AND 1)) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_order_line_items)
UNION ALL
SELECT 'fact_returns' AS table_name, 'domain:quantity' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (quantity > 0)) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'product_promotions' AS table_name, 'domain:discount_rate' AS rule, CAST(COUNT(*) FILTER (WHERE NOT (discount_rate BETWEEN 0 AND 1)) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'dim_regions' AS table_name, 'length:country' AS rule, CAST(COUNT(*) FILTER (WHERE length(country) > 50) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_regions' AS table_name, 'length:region_name' AS rule, CAST(COUNT(*) FILTER (WHERE length(region_name) > 50) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_regions' AS table_name, 'length:territory' AS rule, CAST(COUNT(*) FILTER (WHERE length(territory) > 50) AS BIGINT) AS violations FROM dim_regions
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'length:employee_code' AS rule, CAST(COUNT(*) FILTER (WHERE length(employee_code) > 20) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_sales_reps' AS table_name, 'length:full_name' AS rule, CAST(COUNT(*) FILTER (WHERE length(full_name) > 100) AS BIGINT) AS violations FROM dim_sales_reps
UNION ALL
SELECT 'dim_customers' AS table_name, 'length:customer_code' AS rule, CAST(COUNT(*) FILTER (WHERE length(customer_code) > 20) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'length:customer_name' AS rule, CAST(COUNT(*) FILTER (WHERE length(customer_name) > 100) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'length:tier' AS rule, CAST(COUNT(*) FILTER (WHERE length(tier) > 10) AS BIGINT) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_categories' AS table_name, 'length:category_name' AS rule, CAST(COUNT(*) FILTER (WHERE length(category_name) > 100) AS BIGINT) AS violations FROM dim_categories
UNION ALL
SELECT 'dim_products' AS table_name, 'length:product_name' AS rule, CAST(COUNT(*) FILTER (WHERE length(product_name) > 100) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'length:sku' AS rule, CAST(COUNT(*) FILTER (WHERE length(sku) > 50) AS BIGINT) AS violations FROM dim_products
UNION ALL
SELECT 'product_promotions' AS table_name, 'length:promotion_name' AS rule, CAST(COUNT(*) FILTER (WHERE length(promotion_name) > 100) AS BIGINT) AS violations FROM product_promotions
UNION ALL
SELECT 'fact_returns' AS table_name, 'length:reason' AS rule, CAST(COUNT(*) FILTER (WHERE length(reason) > 100) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM fact_returns)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, 'length:status' AS rule, CAST(COUNT(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS violations FROM fact_sales_orders
