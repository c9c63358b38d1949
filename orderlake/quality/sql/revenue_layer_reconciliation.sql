WITH ranked AS (
    SELECT order_id, payment_id, amount, row_number() OVER newest AS turn, rank() OVER newest AS place,
           first_value(payment_id) OVER newest AS winning_id
    FROM bronze_payments
    WINDOW newest AS (
        PARTITION BY order_id
        ORDER BY updated_at DESC, payment_id DESC, amount DESC NULLS LAST, currency DESC NULLS LAST,
                 payment_status DESC NULLS LAST, payment_date DESC NULLS LAST, created_at DESC
    )
), judged AS (
    SELECT amount, turn,
           CASE WHEN turn > place THEN 'REPEATED'
                WHEN place > 1 AND payment_id = winning_id THEN 'OLD_VERSION'
                WHEN place > 1 THEN 'OTHER_PAYMENT'
                WHEN o.order_id IS NULL THEN 'NO_ORDER'
                WHEN rtrim(o.status, ' ') <> 'CANCELLED' THEN 'REVENUE'
                ELSE 'NOT_LIVE'
           END AS outcome
    FROM ranked r
    LEFT JOIN silver_orders o ON o.order_id = r.order_id
)
SELECT outcome, count(turn) AS row_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM unnest(['REPEATED', 'OLD_VERSION', 'OTHER_PAYMENT', 'NO_ORDER', 'NOT_LIVE', 'REVENUE']) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
