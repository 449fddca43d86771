-- Active products with no line on an order dated on or after 2024-12-31.
SELECT CAST(p.product_id AS BIGINT) AS product_id, p.sku, p.product_name, CAST(p.category_id AS BIGINT) AS category_id, p.is_active
FROM dim_products p
WHERE p.is_active AND NOT EXISTS (
  SELECT 1 FROM fact_order_line_items l JOIN fact_sales_orders o ON l.order_id = o.order_id
  WHERE l.product_id = p.product_id AND o.order_date >= DATE '2025-12-31' - INTERVAL 12 MONTH
)
