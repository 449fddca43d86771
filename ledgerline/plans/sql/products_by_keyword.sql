-- Products whose name contains Pro, Plus or Max, case ignored.
SELECT CAST(product_id AS BIGINT) AS product_id, product_name
FROM dim_products
WHERE contains(lower(trim(product_name)), 'pro') OR contains(lower(trim(product_name)), 'plus')
   OR contains(lower(trim(product_name)), 'max')
