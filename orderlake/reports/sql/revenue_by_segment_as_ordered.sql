WITH moments AS (
    SELECT customer_id, updated_at, segment
    FROM bronze_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY full_name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST, segment DESC NULLS LAST
    ) = 1
), periods AS (
    SELECT customer_id, segment,
           if(updated_at = min(updated_at) OVER (PARTITION BY customer_id), TIMESTAMP '0001-01-01', updated_at) AS since
    FROM moments
)
SELECT p.segment AS ordered_segment, c.segment AS current_segment,
       count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM dated_sales s
ASOF JOIN periods p ON s.customer_id = p.customer_id AND s.order_date >= p.since
JOIN silver_customers c ON s.customer_id = c.customer_id
WHERE live
GROUP BY ALL
