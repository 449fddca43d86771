-- Top 50 customers by trailing-year net, with profile and geography.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items)
SELECT CAST(c.customer_id AS BIGINT) AS customer_id, c.customer_code, c.customer_name, c.tier AS customer_tier, c.credit_limit,
       r.country, r.region_name, r.territory, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue
FROM lines l JOIN fact_sales_orders o ON l.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_regions r ON c.region_id = r.region_id
WHERE o.order_date >= DATE '2025-12-31' - INTERVAL 12 MONTH
GROUP BY c.customer_id, c.customer_code, c.customer_name, c.tier, c.credit_limit, r.country, r.region_name, r.territory
ORDER BY net_revenue DESC NULLS LAST, customer_id
LIMIT 50
