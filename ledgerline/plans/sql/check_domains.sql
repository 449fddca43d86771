-- Distinct rows breaking each value rule and text length limit; NULL passes.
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
