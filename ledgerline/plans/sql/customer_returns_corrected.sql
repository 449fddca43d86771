-- Units sold and returned per customer, each return matched to its own line.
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
), rets AS (SELECT DISTINCT * FROM fact_returns),
per_line AS (SELECT line_item_id, SUM(quantity) AS returned FROM rets GROUP BY 1),
g AS (
  SELECT b.customer_id, SUM(b.quantity) AS sold, SUM(pl.returned) AS returned
  FROM base b LEFT JOIN per_line pl ON pl.line_item_id = b.line_item_id
  GROUP BY 1
)
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(sold AS BIGINT) AS total_units_sold,
       CAST(returned AS BIGINT) AS total_units_returned,
       100.0 * CAST(returned AS DOUBLE) / NULLIF(CAST(sold AS DOUBLE), 0) AS return_rate_pct
FROM g
