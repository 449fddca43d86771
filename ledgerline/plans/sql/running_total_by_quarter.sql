-- Running order net within each rep region and quarter, by order date then order id.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
o AS (
  SELECT r.region_name, year(o.order_date) AS year, quarter(o.order_date) AS quarter, o.order_date, o.order_id,
         SUM(l.quantity * l.unit_price * (1 - l.discount)) AS order_revenue
  FROM fact_sales_orders o JOIN dim_sales_reps s ON o.sales_rep_id = s.sales_rep_id
  JOIN dim_regions r ON s.region_id = r.region_id
  JOIN lines l ON l.order_id = o.order_id
  GROUP BY 1, 2, 3, 4, 5
)
SELECT region_name, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, CAST(order_id AS BIGINT) AS order_id,
       CAST(order_revenue AS DECIMAL(38,4)) AS order_revenue,
       CAST(SUM(order_revenue) OVER (PARTITION BY region_name, year, quarter ORDER BY order_date, order_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total
FROM o
