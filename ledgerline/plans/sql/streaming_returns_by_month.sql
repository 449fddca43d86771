-- Final state of the returns stream: distinct returns, units and value per return month and reason.
SELECT CAST(date_trunc('month', return_date) AS DATE) AS month, reason,
       CAST(COUNT(*) AS BIGINT) AS return_count, CAST(SUM(quantity) AS BIGINT) AS units_returned,
       CAST(SUM(COALESCE(return_amount, 0)) AS DECIMAL(38,2)) AS return_value
FROM (SELECT DISTINCT * FROM fact_returns)
GROUP BY 1, 2
