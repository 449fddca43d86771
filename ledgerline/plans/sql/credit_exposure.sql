-- Gross value of each customer's open orders against its credit limit.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
open_orders AS (
  SELECT o.customer_id, o.order_id, (SELECT SUM(quantity * unit_price) FROM lines l WHERE l.order_id = o.order_id) AS value
  FROM fact_sales_orders o WHERE o.status IN ('Pending', 'Partially Delivered')
),
x AS (
  SELECT c.customer_id, c.credit_limit, COUNT(o.order_id) AS open_orders, COALESCE(SUM(o.value), 0) AS open_value
  FROM dim_customers c LEFT JOIN open_orders o ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.credit_limit
)
SELECT customer_id, credit_limit, open_orders, CAST(open_value AS DECIMAL(38,2)) AS open_value,
       CAST(credit_limit - open_value AS DECIMAL(38,2)) AS available_credit, open_value > credit_limit AS over_limit
FROM x
