SELECT customer_id, full_name, country, segment
FROM silver_customers
WHERE rtrim(country, ' ') = 'AE'
