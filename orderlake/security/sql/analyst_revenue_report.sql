WITH visible AS (
    SELECT 'owner' AS reader, customer_id, segment FROM silver_customers
    UNION ALL
    SELECT 'analyst', customer_id, segment FROM silver_customers WHERE rtrim(country, ' ') = 'AE'
)
SELECT reader, segment, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue,
       (SELECT sum(amount) FROM dated_sales WHERE live)::DECIMAL(20, 2) AS fact_revenue
FROM dated_sales
JOIN visible USING (customer_id)
WHERE live
GROUP BY reader, segment
