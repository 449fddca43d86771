-- Orders with no assignment valid on the order date, or paired with an assignment of another rep.
WITH p AS (
  SELECT o.order_id, o.order_date, c.customer_id, c.customer_name, o.sales_rep_id AS order_rep,
         a.sales_rep_id AS assigned_rep, a.assignment_id
  FROM fact_sales_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN rep_customer_assignments a ON a.customer_id = o.customer_id
       AND a.start_date <= o.order_date AND (a.end_date IS NULL OR a.end_date >= o.order_date)
)
SELECT CAST(p.order_id AS BIGINT) AS order_id, p.order_date, CAST(p.customer_id AS BIGINT) AS customer_id, p.customer_name,
       CAST(p.order_rep AS BIGINT) AS order_sales_rep_id, s1.full_name AS order_sales_rep_name,
       CAST(p.assigned_rep AS BIGINT) AS assigned_sales_rep_id, s2.full_name AS assigned_sales_rep_name
FROM p LEFT JOIN dim_sales_reps s1 ON p.order_rep = s1.sales_rep_id
LEFT JOIN dim_sales_reps s2 ON p.assigned_rep = s2.sales_rep_id
WHERE p.assignment_id IS NULL OR p.assigned_rep <> p.order_rep
