WITH payments_before AS (
    SELECT * FROM bronze_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id
        ORDER BY updated_at DESC, order_id DESC, amount DESC NULLS LAST, currency DESC NULLS LAST,
                 payment_status DESC NULLS LAST) = 1
), orders_after AS (
    SELECT * EXCLUDE (stale) REPLACE (
        if(stale, 'CANCELLED', status) AS status, if(stale, TIMESTAMP '2026-07-01', updated_at) AS updated_at)
    FROM (
        SELECT *, upper(rtrim(status, ' ')) IN ('PLACED', 'CONFIRMED') AND order_date < TIMESTAMP '2026-06-01' AS stale
        FROM latest_orders
    )
), pending AS (
    SELECT payment_id, row_number() OVER (ORDER BY payment_id) AS turn
    FROM payments_before WHERE upper(rtrim(payment_status, ' ')) = 'PENDING'
), unbilled AS (
    SELECT order_id, coalesce(sum(quantity * unit_price::DECIMAL(21, 2)), 0) AS total
    FROM orders_after LEFT JOIN silver_order_items USING (order_id)
    WHERE upper(rtrim(status, ' ')) <> 'CANCELLED' AND order_id NOT IN (SELECT order_id FROM payments_before)
    GROUP BY order_id HAVING abs(total) <= 99999999.99
), payments_after AS (
    SELECT payment_id, order_id, amount, currency,
           CASE WHEN turn <= 15 THEN 'PAID' WHEN turn <= 18 THEN 'FAILED' ELSE payment_status END AS payment_status,
           if(turn <= 18, TIMESTAMP '2026-07-01', updated_at) AS updated_at
    FROM payments_before LEFT JOIN pending USING (payment_id)
    UNION ALL
    SELECT (SELECT coalesce(max(p.payment_id), 0) FROM payments_before p) + row_number() OVER (ORDER BY order_id),
           order_id, total::DECIMAL(10, 2), 'AED', 'PENDING', TIMESTAMP '2026-07-01'
    FROM unbilled
), runs (run_no, mark, run_time) AS (
    VALUES (1, TIMESTAMP '1900-01-01', TIMESTAMP '2026-06-30'), (2, TIMESTAMP '2026-06-30', TIMESTAMP '2026-07-01')
), landed_orders AS (
    SELECT * FROM (SELECT *, 1 AS run_no FROM latest_orders UNION ALL SELECT *, 2 FROM orders_after)
    JOIN runs USING (run_no) WHERE updated_at > mark AND updated_at <= run_time
), landed_payments AS (
    SELECT *
    FROM (SELECT *, 1 AS run_no FROM payments_before UNION ALL BY NAME SELECT *, 2 AS run_no FROM payments_after)
    JOIN runs USING (run_no) WHERE updated_at > mark AND updated_at <= run_time
)
SELECT order_id, customer_id, date_key, amount, if(first_run = 1, first_currency, last_currency) AS currency,
       order_status, payment_status, order_landed, coalesce(payments_landed, 0) AS payments_landed
FROM (
    SELECT order_id, first(customer_id ORDER BY run_no) AS customer_id, min(run_no) AS first_run,
           strftime(first(order_date ORDER BY run_no), '%Y%m%d')::INTEGER AS date_key,
           upper(last(status ORDER BY run_no)) AS order_status, max(run_no) = 2 AS order_landed
    FROM landed_orders GROUP BY order_id
) LEFT JOIN (
    SELECT order_id, last(amount ORDER BY updated_at, payment_id) AS amount,
           last(currency ORDER BY updated_at, payment_id) FILTER (run_no = 1) AS first_currency,
           last(currency ORDER BY updated_at, payment_id) AS last_currency,
           upper(last(payment_status ORDER BY updated_at, payment_id)) AS payment_status,
           count(*) FILTER (run_no = 2) AS payments_landed
    FROM landed_payments GROUP BY order_id
) USING (order_id)
