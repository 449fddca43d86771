-- Net sales per calendar quarter and product category.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
       CAST(p.category_id AS BIGINT) AS category_id,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_products p ON l.product_id = p.product_id
GROUP BY 1, 2, 3
