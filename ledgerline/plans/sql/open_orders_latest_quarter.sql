-- Gross value of open orders in Q3 of the latest year with such orders.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
open_q AS (
  SELECT * FROM fact_sales_orders
  WHERE status IN ('Pending', 'Partially Delivered') AND quarter(order_date) = 3
),
y AS (SELECT MAX(year(order_date)) AS y FROM open_q)
SELECT CAST(o.order_id AS BIGINT) AS order_id, c.customer_name, o.order_date, o.status,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_order_value
FROM open_q o JOIN y ON year(o.order_date) = y.y
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN lines l ON l.order_id = o.order_id
GROUP BY o.order_id, c.customer_name, o.order_date, o.status
