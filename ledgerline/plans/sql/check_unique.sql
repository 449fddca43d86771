-- Distinct key values occurring on more than one row, per primary and natural key.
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
