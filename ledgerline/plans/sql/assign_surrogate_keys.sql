-- Products numbered 1..N by sku byte order, with zero-padded codes.
WITH n AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY sku COLLATE "binary") AS new_id FROM dim_products)
SELECT CAST(product_id AS BIGINT) AS product_id, CAST(new_id AS BIGINT) AS new_id,
       'SKU' || CASE WHEN length(CAST(new_id AS VARCHAR)) >= 6 THEN CAST(new_id AS VARCHAR) ELSE lpad(CAST(new_id AS VARCHAR), 6, '0') END AS code
FROM n
