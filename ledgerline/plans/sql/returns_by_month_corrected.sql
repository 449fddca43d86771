-- Returns per category, customer country, reason and return month, each matched to its own line.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
base AS (
  SELECT l.line_item_id, o.order_id, o.order_date, c.customer_id, r.country, r.region_name,
         p.product_id, k.category_name, l.quantity,
         l.quantity * l.unit_price * (1 - l.discount) AS net_price,
         l.quantity * p.unit_cost AS total_cost
  FROM lines l
  JOIN fact_sales_orders o ON l.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_regions r ON c.region_id = r.region_id
  JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  JOIN dim_products p ON l.product_id = p.product_id
  JOIN dim_categories k ON p.category_id = k.category_id
), rets AS (SELECT DISTINCT * FROM fact_returns)
SELECT b.category_name, b.country, r.reason, CAST(date_trunc('month', r.return_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS return_count, CAST(SUM(r.quantity) AS BIGINT) AS total_units_returned,
       CAST(SUM(COALESCE(r.return_amount, 0)) AS DECIMAL(38,2)) AS total_return_value
FROM rets r JOIN base b ON r.line_item_id = b.line_item_id
GROUP BY 1, 2, 3, 4
