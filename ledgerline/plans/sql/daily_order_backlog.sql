-- Orders that wait for shipment on each day, per customer country.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
waiting AS (
  SELECT r.country, o.order_id, o.order_date AS first_day, o.shipping_date - 1 AS last_day,
         COALESCE((SELECT SUM(quantity * unit_price) FROM lines l WHERE l.order_id = o.order_id), 0) AS value
  FROM fact_sales_orders o JOIN dim_customers c ON c.customer_id = o.customer_id JOIN dim_regions r ON r.region_id = c.region_id
  WHERE o.shipping_date IS NOT NULL OR o.status IN ('Pending', 'Partially Delivered')
),
days AS (
  SELECT CAST(UNNEST(GENERATE_SERIES(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM fact_sales_orders
)
SELECT d.day, c.country, COUNT(w.order_id) AS waiting_orders, CAST(COALESCE(SUM(w.value), 0) AS DECIMAL(38,2)) AS waiting_value
FROM days d CROSS JOIN (SELECT DISTINCT country FROM dim_regions) c
LEFT JOIN waiting w ON w.country = c.country AND w.first_day <= d.day AND (w.last_day >= d.day OR w.last_day IS NULL)
GROUP BY d.day, c.country
