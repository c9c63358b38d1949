WITH paid_orders AS (
    SELECT order_id, min(payment_date) AS first_paid_at
    FROM bronze_payments
    WHERE upper(rtrim(payment_status, ' ')) = 'PAID'
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date + INTERVAL 24 HOUR AS due_at, first_paid_at
FROM dated_sales
LEFT JOIN paid_orders USING (order_id)
WHERE live AND due_at <= TIMESTAMP '2026-07-01' AND (first_paid_at IS NULL OR first_paid_at > due_at)
