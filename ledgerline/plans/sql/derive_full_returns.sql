-- Recall returns: every sold line (quantity > 0) of an existing order and an inactive product.
SELECT CAST(l.line_item_id AS BIGINT) AS line_item_id, CAST(o.order_date + INTERVAL 7 DAY AS DATE) AS return_date, l.quantity,
       CAST(round(l.quantity * l.unit_price * (1 - l.discount), 2) AS DECIMAL(12,2)) AS return_amount,
       'Recall' AS reason
FROM (SELECT DISTINCT * FROM fact_order_line_items) l
JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_products p ON l.product_id = p.product_id
WHERE l.quantity > 0 AND p.is_active = false
