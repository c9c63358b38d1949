SELECT customer_id,
       (sum(amount) FILTER (live))::DECIMAL(20, 2) AS total_revenue,
       (sum(amount) FILTER (live AND paid))::DECIMAL(20, 2) AS paid_revenue,
       nullif(count(*) FILTER (live), 0) AS order_count,
       nullif(count(*) FILTER (NOT live), 0) AS cancelled_orders,
       nullif(count(*) FILTER (NOT live), 0) / count(live) AS cancellation_rate
FROM dated_sales
GROUP BY customer_id
