-- 100 x net / quota per rep over (line, covering quota) pairs.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(o.sales_rep_id AS BIGINT) AS sales_rep_id,
       100.0 * CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DOUBLE)
         / NULLIF(CAST(SUM(q.quota_amount) AS DOUBLE), 0) AS quota_attainment
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
JOIN fact_quotas q ON q.sales_rep_id = o.sales_rep_id AND o.order_date BETWEEN q.period_start AND q.period_end
GROUP BY 1
