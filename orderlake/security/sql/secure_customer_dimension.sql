SELECT 'owner' AS reader, customer_id, full_name, email, country, segment
FROM silver_customers
UNION ALL
SELECT 'analyst', customer_id, full_name, left(email, 1) || 'XXX@XXXX.com', country, segment
FROM silver_customers
WHERE rtrim(country, ' ') = 'AE'
