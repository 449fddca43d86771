-- One row per distinct line whose order, customer, region, rep and product exist.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(o.order_id AS BIGINT) AS order_id, o.order_date, o.shipping_date, o.status,
       CAST(c.customer_id AS BIGINT) AS customer_id, c.customer_code, c.customer_name, c.tier AS customer_tier,
       CAST(r.region_id AS BIGINT) AS region_id, r.country, r.region_name, r.territory,
       CAST(s.sales_rep_id AS BIGINT) AS sales_rep_id, s.employee_code, s.full_name AS sales_rep_name,
       CAST(l.line_item_id AS BIGINT) AS line_item_id, CAST(p.product_id AS BIGINT) AS product_id, p.sku, p.product_name,
       CAST(p.category_id AS BIGINT) AS category_id, l.quantity, l.unit_price, l.discount,
       CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS total_price,
       CAST(l.quantity * l.unit_price * l.discount AS DECIMAL(27,4)) AS discount_amount,
       CAST(l.quantity * l.unit_price * (1 - l.discount) AS DECIMAL(28,4)) AS net_price
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_regions r ON c.region_id = r.region_id
JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
JOIN dim_products p ON l.product_id = p.product_id
