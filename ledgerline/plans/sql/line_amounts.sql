-- Distinct lines with gross, discount amount and net.
SELECT CAST(line_item_id AS BIGINT) AS line_item_id, CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id,
       quantity, unit_price, discount,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS total_price,
       CAST(quantity * unit_price * discount AS DECIMAL(27,4)) AS discount_amount,
       CAST(quantity * unit_price * (1 - discount) AS DECIMAL(28,4)) AS net_price
FROM (SELECT DISTINCT * FROM fact_order_line_items)
