-- 100 x sales within each quota period / quota, each quota row once, per rep.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
per_quota AS (
  SELECT q.quota_id, q.sales_rep_id, q.quota_amount,
         COALESCE((SELECT SUM(l.quantity * l.unit_price * (1 - l.discount))
                   FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
                   WHERE o.sales_rep_id = q.sales_rep_id
                     AND o.order_date BETWEEN q.period_start AND q.period_end), 0) AS sold
  FROM fact_quotas q JOIN dim_sales_reps s ON q.sales_rep_id = s.sales_rep_id
),
g AS (SELECT sales_rep_id, SUM(sold) AS revenue, SUM(quota_amount) AS quota FROM per_quota GROUP BY 1)
SELECT CAST(sales_rep_id AS BIGINT) AS sales_rep_id,
       100.0 * CAST(revenue AS DOUBLE) / NULLIF(CAST(quota AS DOUBLE), 0) AS quota_attainment
FROM g
