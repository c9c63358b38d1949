WITH runs (run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2026-06-30'), (2, TIMESTAMP '2026-07-01')
), customers_seen AS (
    SELECT run_no, customer_id, segment
    FROM runs JOIN bronze_customers ON updated_at <= run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_no, customer_id
        ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST,
                 country DESC NULLS LAST, segment DESC NULLS LAST
    ) = 1
), orders_seen AS (
    SELECT run_no, order_id, customer_id, status
    FROM runs JOIN bronze_orders ON updated_at <= run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_no, order_id
        ORDER BY updated_at DESC, customer_id DESC, order_date DESC, status DESC NULLS LAST
    ) = 1
), payments_seen AS (
    SELECT run_no, order_id, amount
    FROM runs JOIN bronze_payments ON updated_at <= run_time
    QUALIFY row_number() OVER (
        PARTITION BY run_no, order_id ORDER BY updated_at DESC, payment_id DESC, amount DESC NULLS LAST
    ) = 1
), stored AS (
    SELECT run_no, order_id, status,
           first_value(customer_id) OVER (PARTITION BY order_id ORDER BY run_no) AS customer_id
    FROM orders_seen
)
SELECT run_no, segment, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM stored
JOIN customers_seen USING (run_no, customer_id)
LEFT JOIN payments_seen USING (run_no, order_id)
WHERE upper(rtrim(status, ' ')) <> 'CANCELLED'
GROUP BY run_no, segment
