-- Products never sold into a region whose net since 2024-12-31 (exclusive) exceeds 1000000.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
sales AS (
  SELECT c.region_id, o.order_date, l.product_id, l.quantity * l.unit_price * (1 - l.discount) AS net
  FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_regions r ON c.region_id = r.region_id
),
top_regions AS (
  SELECT region_id FROM sales WHERE order_date > DATE '2025-12-31' - INTERVAL 1 YEAR
  GROUP BY 1 HAVING SUM(net) > 1000000
)
SELECT CAST(p.product_id AS BIGINT) AS product_id, p.product_name
FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.product_id = p.product_id AND s.region_id IN (SELECT region_id FROM top_regions))
