-- Products with exact list-price margin above 0.3; percentage rounded half up to one decimal in integer arithmetic.
WITH m AS (
  SELECT product_id, product_name, unit_cost, list_price,
         CAST(round(list_price * 100) AS BIGINT) AS lp, CAST(round(unit_cost * 100) AS BIGINT) AS uc
  FROM dim_products
  WHERE CASE WHEN list_price > 0 THEN (list_price - unit_cost) > 0.3 * list_price
             WHEN list_price < 0 THEN (list_price - unit_cost) < 0.3 * list_price END
)
SELECT CAST(product_id AS BIGINT) AS product_id, product_name, unit_cost, list_price,
       CAST(CAST((2 * abs(1000 * (lp - uc)) + abs(lp)) // (2 * abs(lp)) AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS margin_percent
FROM m
