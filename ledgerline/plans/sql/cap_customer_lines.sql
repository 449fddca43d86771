-- Distinct lines; those of existing orders of customers 1..40 get quantity 1 and price capped at 200.00.
WITH x AS (
  SELECT l.line_item_id, l.order_id, l.product_id,
         CASE WHEN o.customer_id <= 40 THEN 1 ELSE l.quantity END AS quantity,
         CAST(CASE WHEN o.customer_id <= 40 THEN least(l.unit_price, 200.00) ELSE l.unit_price END AS DECIMAL(10,2)) AS unit_price,
         l.discount
  FROM (SELECT DISTINCT * FROM fact_order_line_items) l LEFT JOIN fact_sales_orders o ON l.order_id = o.order_id
)
SELECT CAST(line_item_id AS BIGINT) AS line_item_id, CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id,
       CAST(quantity AS INTEGER) AS quantity, unit_price, discount,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS total_price,
       CAST(quantity * unit_price * discount AS DECIMAL(27,4)) AS discount_amount,
       CAST(quantity * unit_price * (1 - discount) AS DECIMAL(28,4)) AS net_price
FROM x
