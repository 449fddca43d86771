-- Margin of every distinct line at current product cost; percentage as a fraction of net.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
x AS (
  SELECT l.line_item_id, l.order_id, l.product_id, p.product_name, l.quantity, p.unit_cost, l.unit_price, l.discount,
         l.quantity * l.unit_price * (1 - l.discount) AS net_price, l.quantity * p.unit_cost AS total_cost
  FROM lines l JOIN dim_products p ON l.product_id = p.product_id
)
SELECT CAST(line_item_id AS BIGINT) AS line_item_id, CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id AS BIGINT) AS product_id, product_name, quantity, unit_cost, unit_price, discount,
       CAST(net_price AS DECIMAL(28,4)) AS net_price, CAST(total_cost AS DECIMAL(21,2)) AS total_cost,
       CAST(net_price - total_cost AS DECIMAL(29,4)) AS realized_margin_value,
       CAST(net_price - total_cost AS DOUBLE) / NULLIF(CAST(net_price AS DOUBLE), 0) AS realized_margin_pct
FROM x
