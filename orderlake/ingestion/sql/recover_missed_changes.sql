WITH missed AS (
    SELECT * EXCLUDE (change_id, committed_at)
    FROM payment_changes
    WHERE committed_at <= TIMESTAMP '2026-07-01' AND updated_at <= coalesce(
        (SELECT last_watermark FROM watermark_control WHERE object_name = 'payments'), TIMESTAMP '1900-01-01')
    EXCEPT
    SELECT * FROM bronze_payments
)
SELECT * EXCLUDE (appended), row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, payment_id DESC, amount DESC NULLS LAST, currency DESC NULLS LAST,
             payment_status DESC NULLS LAST, payment_date DESC NULLS LAST, created_at DESC
) = 1 AS is_current
FROM (SELECT *, true AS appended FROM missed UNION ALL SELECT *, false FROM bronze_payments)
QUALIFY appended
