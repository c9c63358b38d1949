SELECT (row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, customer_id))::INTEGER AS revenue_rank,
       customer_id, full_name, segment, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM dated_sales
JOIN silver_customers USING (customer_id)
WHERE live
GROUP BY customer_id, full_name, segment
QUALIFY revenue_rank <= 100
