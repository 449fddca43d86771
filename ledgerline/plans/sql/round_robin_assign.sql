-- Customers and reps are numbered by id; customer k goes to rep (k mod reps) + 1.
SELECT c.customer_id, r.sales_rep_id, DATE '2022-01-01' AS start_date, CAST(NULL AS DATE) AS end_date
FROM (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM dim_customers) c
JOIN (
    SELECT sales_rep_id, row_number() OVER (ORDER BY sales_rep_id) AS k, count(*) OVER () AS n
    FROM dim_sales_reps
) r ON r.k = c.k % r.n + 1
