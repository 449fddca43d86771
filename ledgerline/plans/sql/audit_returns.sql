-- Lines with more units returned than sold, or more money refunded than earned.
WITH lines AS (SELECT DISTINCT * FROM fact_order_line_items),
returned AS (
  SELECT line_item_id, SUM(quantity) AS quantity, SUM(return_amount) AS amount
  FROM (SELECT DISTINCT * FROM fact_returns) GROUP BY line_item_id
),
x AS (
  SELECT l.line_item_id, l.order_id, l.product_id, l.quantity AS sold_quantity, CAST(r.quantity AS BIGINT) AS returned_quantity,
         CAST(ROUND(l.quantity * l.unit_price * (1 - l.discount), 2) AS DECIMAL(38,2)) AS line_net,
         CAST(r.amount AS DECIMAL(38,2)) AS refunded_amount
  FROM lines l JOIN returned r ON r.line_item_id = l.line_item_id
)
SELECT * FROM x WHERE returned_quantity > sold_quantity OR refunded_amount > line_net
