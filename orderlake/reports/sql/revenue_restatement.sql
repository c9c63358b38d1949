WITH reports (is_restated, seen_at) AS (
    VALUES (false, TIMESTAMP '2026-06-01'), (true, TIMESTAMP '2026-07-01')
), orders_seen AS (
    SELECT is_restated, order_id, order_date, status
    FROM reports JOIN bronze_orders ON updated_at <= seen_at
    QUALIFY row_number() OVER (
        PARTITION BY is_restated, order_id
        ORDER BY updated_at DESC, customer_id DESC, order_date DESC, status DESC NULLS LAST
    ) = 1
), payments_seen AS (
    SELECT is_restated, order_id, amount
    FROM reports JOIN bronze_payments ON updated_at <= seen_at
    QUALIFY row_number() OVER (
        PARTITION BY is_restated, order_id ORDER BY updated_at DESC, payment_id DESC, amount DESC NULLS LAST
    ) = 1
)
SELECT strftime(order_date, '%Y%m')::INTEGER AS year_month,
       coalesce(sum(amount) FILTER (NOT is_restated), 0)::DECIMAL(20, 2) AS reported_revenue,
       coalesce(sum(amount) FILTER (is_restated), 0)::DECIMAL(20, 2) AS restated_revenue,
       (restated_revenue - reported_revenue)::DECIMAL(20, 2) AS difference
FROM orders_seen
LEFT JOIN payments_seen USING (is_restated, order_id)
WHERE upper(rtrim(status, ' ')) <> 'CANCELLED' AND order_date < TIMESTAMP '2026-06-01'
GROUP BY 1
