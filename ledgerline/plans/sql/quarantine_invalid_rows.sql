-- One row per distinct fact or bridge row and each rule it breaks.
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'not_null:order_id' AS rule FROM fact_sales_orders x WHERE order_id IS NULL
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'not_null:customer_id' AS rule FROM fact_sales_orders x WHERE customer_id IS NULL
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'not_null:sales_rep_id' AS rule FROM fact_sales_orders x WHERE sales_rep_id IS NULL
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'not_null:order_date' AS rule FROM fact_sales_orders x WHERE order_date IS NULL
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'not_null:order_date_id' AS rule FROM fact_sales_orders x WHERE order_date_id IS NULL
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'length:status' AS rule FROM fact_sales_orders x WHERE length(status) > 50
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'fk:customer_id' AS rule FROM fact_sales_orders x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'fk:sales_rep_id' AS rule FROM fact_sales_orders x WHERE sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_reps p WHERE p.sales_rep_id = x.sales_rep_id)
UNION ALL
SELECT 'fact_sales_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'fk:order_date_id' AS rule FROM fact_sales_orders x WHERE order_date_id IS NOT NULL AND order_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'not_null:line_item_id' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE line_item_id IS NULL
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'not_null:order_id' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE order_id IS NULL
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'not_null:product_id' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE product_id IS NULL
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'not_null:quantity' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE quantity IS NULL
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'not_null:unit_price' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE unit_price IS NULL
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'domain:quantity' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE NOT (quantity > 0)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'domain:unit_price' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE NOT (unit_price > 0)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'domain:discount' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE NOT (discount BETWEEN 0 AND 1)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'fk:order_id' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sales_orders p WHERE p.order_id = x.order_id)
UNION ALL
SELECT 'fact_order_line_items' AS table_name, CAST(line_item_id AS BIGINT) AS row_id, 'fk:product_id' AS rule FROM (SELECT DISTINCT * FROM fact_order_line_items) x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'not_null:return_id' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE return_id IS NULL
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'not_null:line_item_id' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE line_item_id IS NULL
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'not_null:return_date' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE return_date IS NULL
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'not_null:return_date_id' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE return_date_id IS NULL
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'not_null:quantity' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE quantity IS NULL
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'domain:quantity' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE NOT (quantity > 0)
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'length:reason' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE length(reason) > 100
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'fk:line_item_id' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE line_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_order_line_items p WHERE p.line_item_id = x.line_item_id)
UNION ALL
SELECT 'fact_returns' AS table_name, CAST(return_id AS BIGINT) AS row_id, 'fk:return_date_id' AS rule FROM (SELECT DISTINCT * FROM fact_returns) x WHERE return_date_id IS NOT NULL AND return_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'not_null:quota_id' AS rule FROM fact_quotas x WHERE quota_id IS NULL
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'not_null:sales_rep_id' AS rule FROM fact_quotas x WHERE sales_rep_id IS NULL
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'not_null:period_start' AS rule FROM fact_quotas x WHERE period_start IS NULL
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'not_null:period_end' AS rule FROM fact_quotas x WHERE period_end IS NULL
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'not_null:quota_amount' AS rule FROM fact_quotas x WHERE quota_amount IS NULL
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'fk:sales_rep_id' AS rule FROM fact_quotas x WHERE sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_reps p WHERE p.sales_rep_id = x.sales_rep_id)
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'fk:period_start_id' AS rule FROM fact_quotas x WHERE period_start_id IS NOT NULL AND period_start_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'fact_quotas' AS table_name, CAST(quota_id AS BIGINT) AS row_id, 'fk:period_end_id' AS rule FROM fact_quotas x WHERE period_end_id IS NOT NULL AND period_end_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, CAST(assignment_id AS BIGINT) AS row_id, 'not_null:assignment_id' AS rule FROM rep_customer_assignments x WHERE assignment_id IS NULL
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, CAST(assignment_id AS BIGINT) AS row_id, 'not_null:sales_rep_id' AS rule FROM rep_customer_assignments x WHERE sales_rep_id IS NULL
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, CAST(assignment_id AS BIGINT) AS row_id, 'not_null:customer_id' AS rule FROM rep_customer_assignments x WHERE customer_id IS NULL
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, CAST(assignment_id AS BIGINT) AS row_id, 'not_null:start_date' AS rule FROM rep_customer_assignments x WHERE start_date IS NULL
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, CAST(assignment_id AS BIGINT) AS row_id, 'fk:sales_rep_id' AS rule FROM rep_customer_assignments x WHERE sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_reps p WHERE p.sales_rep_id = x.sales_rep_id)
UNION ALL
SELECT 'rep_customer_assignments' AS table_name, CAST(assignment_id AS BIGINT) AS row_id, 'fk:customer_id' AS rule FROM rep_customer_assignments x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'not_null:promotion_id' AS rule FROM product_promotions x WHERE promotion_id IS NULL
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'not_null:product_id' AS rule FROM product_promotions x WHERE product_id IS NULL
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'not_null:promotion_name' AS rule FROM product_promotions x WHERE promotion_name IS NULL
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'not_null:discount_rate' AS rule FROM product_promotions x WHERE discount_rate IS NULL
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'not_null:start_date' AS rule FROM product_promotions x WHERE start_date IS NULL
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'not_null:end_date' AS rule FROM product_promotions x WHERE end_date IS NULL
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'domain:discount_rate' AS rule FROM product_promotions x WHERE NOT (discount_rate BETWEEN 0 AND 1)
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'length:promotion_name' AS rule FROM product_promotions x WHERE length(promotion_name) > 100
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'fk:product_id' AS rule FROM product_promotions x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'fk:start_date_id' AS rule FROM product_promotions x WHERE start_date_id IS NOT NULL AND start_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'fk:end_date_id' AS rule FROM product_promotions x WHERE end_date_id IS NOT NULL AND end_date_id NOT BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
UNION ALL
SELECT 'product_promotions' AS table_name, CAST(promotion_id AS BIGINT) AS row_id, 'interval:end_date' AS rule FROM product_promotions x WHERE end_date < start_date
