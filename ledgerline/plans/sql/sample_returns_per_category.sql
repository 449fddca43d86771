-- One sample return per category: the line with the smallest md5 of '0:' || line id, unless already returned.
WITH l AS (
  SELECT li.line_item_id, o.order_date, li.unit_price, li.discount, p.category_id,
         ROW_NUMBER() OVER (PARTITION BY p.category_id
                            ORDER BY md5('0:' || CAST(li.line_item_id AS VARCHAR)), li.line_item_id) AS rn
  FROM (SELECT DISTINCT * FROM fact_order_line_items) li
  JOIN fact_sales_orders o ON li.order_id = o.order_id
  JOIN dim_products p ON li.product_id = p.product_id
)
SELECT CAST(line_item_id AS BIGINT) AS line_item_id, CAST(order_date + INTERVAL 7 DAY AS DATE) AS return_date,
       CAST(1 AS INTEGER) AS quantity, CAST(round(unit_price * (1 - discount), 2) AS DECIMAL(12,2)) AS return_amount,
       'Category Sample' AS reason
FROM l
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM fact_returns r WHERE r.line_item_id = l.line_item_id)
