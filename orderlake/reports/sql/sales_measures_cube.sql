SELECT grouping(year_month, country, segment)::INTEGER AS rolled_up, year_month, country, segment,
       (sum(amount) FILTER (live))::DECIMAL(20, 2) AS total_revenue,
       (sum(amount) FILTER (live AND paid))::DECIMAL(20, 2) AS paid_revenue,
       nullif(count(*) FILTER (live), 0) AS order_count,
       nullif(count(*) FILTER (NOT live), 0) AS cancelled_orders,
       nullif(count(*) FILTER (NOT live), 0) / count(live) AS cancellation_rate
FROM (SELECT *, if(year(order_date) IN (2025, 2026), date_key // 100, NULL) AS year_month FROM dated_sales)
LEFT JOIN silver_customers USING (customer_id)
GROUP BY CUBE (year_month, country, segment)
HAVING count(*) > 0
