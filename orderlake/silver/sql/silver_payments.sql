SELECT payment_id, order_id, amount, currency, upper(p.payment_status) AS payment_status, payment_date, updated_at
FROM bronze_payments p
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, payment_id DESC, amount DESC NULLS LAST, currency DESC NULLS LAST,
             p.payment_status DESC NULLS LAST, payment_date DESC NULLS LAST
) = 1
