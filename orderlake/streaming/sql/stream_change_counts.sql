WITH versions (tbl, id, updated_at) AS (
    SELECT 'customers', customer_id, updated_at FROM bronze_customers
    UNION ALL SELECT 'orders', order_id, updated_at FROM bronze_orders
    UNION ALL SELECT 'payments', payment_id, updated_at FROM bronze_payments
)
SELECT tbl, time_bucket(INTERVAL 5 MINUTE, updated_at) AS window_start,
       count(*) AS landed_rows, count(DISTINCT (id, updated_at)) AS changes
FROM versions
GROUP BY ALL
