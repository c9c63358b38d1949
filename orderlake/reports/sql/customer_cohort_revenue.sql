SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM dated_sales
    WHERE live
)
GROUP BY ALL
