SELECT *, revenue::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS share
FROM (
    SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS revenue,
           (sum(sum(amount)) OVER ())::DECIMAL(20, 2) AS total_revenue
    FROM dated_sales
    WHERE live
    GROUP BY customer_id
)
