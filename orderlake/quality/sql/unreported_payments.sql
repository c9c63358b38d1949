WITH payments AS (
    SELECT order_id, amount, upper(rtrim(payment_status, ' ')) = 'PAID' AS paid
    FROM bronze_payments
    QUALIFY row_number() OVER (
        PARTITION BY order_id, payment_id
        ORDER BY updated_at DESC, amount DESC NULLS LAST, currency DESC NULLS LAST, payment_status DESC NULLS LAST
    ) = 1
)
SELECT order_id, count(p.amount) FILTER (p.paid) AS paid_payments,
       coalesce(sum(p.amount) FILTER (p.paid), 0)::DECIMAL(20, 2) AS collected,
       coalesce(any_value(s.amount) FILTER (s.paid), 0)::DECIMAL(10, 2) AS reported,
       (collected - reported)::DECIMAL(20, 2) AS unreported
FROM dated_sales s
JOIN payments p USING (order_id)
WHERE live
GROUP BY order_id
HAVING unreported <> 0
