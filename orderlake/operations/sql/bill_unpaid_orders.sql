WITH unbilled AS (
    SELECT order_id, coalesce(sum(quantity * unit_price::DECIMAL(21, 2)), 0) AS total
    FROM dated_sales
    LEFT JOIN silver_order_items USING (order_id)
    WHERE live AND order_id NOT IN (SELECT order_id FROM bronze_payments)
    GROUP BY order_id
)
SELECT (SELECT coalesce(max(p.payment_id), 0) FROM bronze_payments p)
           + row_number() OVER (ORDER BY order_id) AS payment_id,
       order_id, total::DECIMAL(10, 2) AS amount, 'AED' AS currency, 'PENDING' AS payment_status,
       NULL::TIMESTAMP AS payment_date, TIMESTAMP '2026-07-01' AS created_at, TIMESTAMP '2026-07-01' AS updated_at
FROM unbilled
WHERE abs(total) <= 99999999.99
