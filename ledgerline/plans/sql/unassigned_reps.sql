-- Reps without an assignment open or ended after 2025-06-30 (six months before 2025-12-31).
SELECT CAST(s.sales_rep_id AS BIGINT) AS sales_rep_id, s.full_name
FROM dim_sales_reps s
WHERE NOT EXISTS (
  SELECT 1 FROM rep_customer_assignments a
  WHERE a.sales_rep_id = s.sales_rep_id
    AND (a.end_date IS NULL OR a.end_date > DATE '2025-12-31' - INTERVAL 6 MONTH)
)
