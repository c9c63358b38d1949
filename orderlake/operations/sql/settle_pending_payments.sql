WITH latest AS (
    SELECT *
    FROM bronze_payments
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY updated_at DESC, order_id DESC, amount DESC NULLS LAST, currency DESC NULLS LAST,
                 payment_status DESC NULLS LAST, payment_date DESC NULLS LAST, created_at DESC
    ) = 1
), pending AS (
    SELECT payment_id, row_number() OVER (ORDER BY payment_id) AS turn
    FROM latest
    WHERE upper(rtrim(payment_status, ' ')) = 'PENDING'
)
SELECT * EXCLUDE (turn) REPLACE (
    CASE WHEN turn <= 15 THEN 'PAID' WHEN turn <= 18 THEN 'FAILED' ELSE payment_status END AS payment_status,
    if(turn <= 15, TIMESTAMP '2026-07-01', payment_date) AS payment_date,
    if(turn <= 18, TIMESTAMP '2026-07-01', updated_at) AS updated_at
)
FROM latest
LEFT JOIN pending USING (payment_id)
