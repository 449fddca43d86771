-- Belgian Gold customers with credit above 50000, exact comparisons.
SELECT c.customer_code, c.customer_name, c.tier, c.credit_limit, r.country, r.region_name
FROM dim_customers c JOIN dim_regions r ON c.region_id = r.region_id
WHERE r.country = 'Belgium' AND c.tier = 'Gold' AND c.credit_limit > 50000
