SELECT segment, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM dated_sales
JOIN silver_customers USING (customer_id)
WHERE live
GROUP BY segment
