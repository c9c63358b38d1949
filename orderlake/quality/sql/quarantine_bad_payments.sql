SELECT *,
       CASE WHEN amount IS NULL OR currency IS NULL OR payment_status IS NULL THEN 'null_value'
            WHEN length(currency) > 5 OR length(payment_status) > 20 THEN 'too_long'
            WHEN upper(rtrim(payment_status, ' ')) NOT IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED') THEN 'bad_status'
            WHEN order_id NOT IN (SELECT order_id FROM bronze_orders) THEN 'unknown_order'
       END AS reason
FROM bronze_payments
WHERE reason IS NOT NULL
