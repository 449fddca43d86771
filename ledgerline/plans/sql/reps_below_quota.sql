-- Reps with net at least 1500 but below 0.8 x quota, on (line, covering quota) pairs.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
g AS (
  SELECT o.sales_rep_id, SUM(l.quantity * l.unit_price * (1 - l.discount)) AS revenue, SUM(q.quota_amount) AS quota
  FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  JOIN fact_quotas q ON q.sales_rep_id = o.sales_rep_id AND o.order_date BETWEEN q.period_start AND q.period_end
  GROUP BY 1
)
SELECT CAST(sales_rep_id AS BIGINT) AS sales_rep_id, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(quota AS DECIMAL(38,2)) AS quota
FROM g WHERE revenue >= 1500 AND revenue < 0.8 * quota
