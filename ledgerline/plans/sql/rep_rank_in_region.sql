-- Reps ranked in their region by Q4 2025 attainment; revenue multiplied by quota row count, quota the rep's maximum.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
pr AS (
  SELECT s.sales_rep_id, s.full_name, r.region_name, SUM(l.quantity * l.unit_price * (1 - l.discount)) AS revenue
  FROM fact_sales_orders o JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  JOIN dim_regions r ON s.region_id = r.region_id
  LEFT JOIN lines l ON l.order_id = o.order_id
  WHERE o.order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3
),
qs AS (SELECT sales_rep_id, COUNT(*) AS k, MAX(quota_amount) AS quota FROM fact_quotas GROUP BY 1),
a AS (
  SELECT pr.sales_rep_id, pr.full_name, pr.region_name, pr.revenue * COALESCE(qs.k, 1) AS revenue, qs.quota,
         CAST(pr.revenue * COALESCE(qs.k, 1) AS DOUBLE) / NULLIF(CAST(qs.quota AS DOUBLE), 0) AS attainment
  FROM pr LEFT JOIN qs ON pr.sales_rep_id = qs.sales_rep_id
)
SELECT CAST(sales_rep_id AS BIGINT) AS sales_rep_id, full_name, region_name, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(quota AS DECIMAL(12,2)) AS quota, attainment,
       CAST(RANK() OVER (PARTITION BY region_name ORDER BY attainment DESC NULLS LAST) AS INTEGER) AS rank_in_region,
       AVG(attainment) OVER (PARTITION BY region_name) AS region_avg
FROM a
