-- Products on no order line.
SELECT CAST(product_id AS BIGINT) AS product_id, product_name
FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_order_line_items l WHERE l.product_id = p.product_id)
