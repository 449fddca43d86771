-- Gross sales per calendar month and customer country.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(year(o.order_date) AS INTEGER) AS Year, CAST(month(o.order_date) AS INTEGER) AS Month,
       r.country AS Country, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS GrossRevenue
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_regions r ON c.region_id = r.region_id
GROUP BY 1, 2, 3
