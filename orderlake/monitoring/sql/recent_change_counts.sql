SELECT 'customers' AS tbl, count(DISTINCT customer_id) AS changed
FROM bronze_customers WHERE updated_at >= TIMESTAMP '2026-06-30 23:55:00'
UNION ALL
SELECT 'orders', count(DISTINCT order_id)
FROM bronze_orders WHERE updated_at >= TIMESTAMP '2026-06-30 23:55:00'
UNION ALL
SELECT 'payments', count(DISTINCT payment_id)
FROM bronze_payments WHERE updated_at >= TIMESTAMP '2026-06-30 23:55:00'
