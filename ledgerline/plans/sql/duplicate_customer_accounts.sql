-- Accounts whose names are equal but for case and surplus white space.
WITH named AS (
  SELECT *, LOWER(TRIM(REGEXP_REPLACE(customer_name, '[ \t\r\n]+', ' ', 'g'))) AS name FROM dim_customers
)
SELECT customer_id, customer_name, MIN(customer_id) OVER g AS main_customer_id, COUNT(*) OVER g AS account_count,
       CAST(SUM(credit_limit) OVER g AS DECIMAL(38,2)) AS combined_credit_limit
FROM named WHERE name <> '' WINDOW g AS (PARTITION BY name) QUALIFY COUNT(*) OVER g > 1
