SELECT (sum(amount) FILTER (live))::DECIMAL(20, 2) AS total_revenue,
       nullif(count(*) FILTER (NOT live), 0) / count(live) AS cancellation_rate
FROM dated_sales
