-- Top five existing reps by all-time net on their orders.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(s.sales_rep_id AS BIGINT) AS sales_rep_id, s.full_name,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS total_revenue
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
GROUP BY s.sales_rep_id, s.full_name
ORDER BY total_revenue DESC NULLS LAST, sales_rep_id
LIMIT 5
