-- One quota of 100000.00 per rep and calendar quarter of 2026.
SELECT CAST(s.sales_rep_id AS BIGINT) AS sales_rep_id,
       make_date(2026, 3 * q.q - 2, 1) AS period_start,
       CAST(last_day(make_date(2026, 3 * q.q, 1)) AS DATE) AS period_end,
       CAST(100000.00 AS DECIMAL(12,2)) AS quota_amount
FROM dim_sales_reps s CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS q) q
