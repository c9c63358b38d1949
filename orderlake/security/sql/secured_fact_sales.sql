SELECT *
FROM fact_sales
WHERE customer_id IN (SELECT customer_id FROM silver_customers WHERE rtrim(country, ' ') = 'AE')
