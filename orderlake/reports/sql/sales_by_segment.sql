SELECT segment, (sum(amount) FILTER (live))::DECIMAL(20, 2) AS total_revenue
FROM dated_sales
LEFT JOIN silver_customers USING (customer_id)
GROUP BY segment
