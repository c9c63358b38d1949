WITH cells AS (
    SELECT segment, unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS month_start
    FROM (SELECT DISTINCT segment FROM silver_customers WHERE segment IS NOT NULL)
), sold AS (
    SELECT segment, date_trunc('month', order_date) AS month_start, order_id, amount
    FROM dated_sales
    JOIN silver_customers USING (customer_id)
    WHERE live
)
SELECT year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month, segment,
       count(order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM cells
LEFT JOIN sold USING (segment, month_start)
GROUP BY ALL
