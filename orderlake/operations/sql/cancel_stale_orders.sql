SELECT * EXCLUDE (stale) REPLACE (
    if(stale, 'CANCELLED', status) AS status,
    if(stale, TIMESTAMP '2026-07-01', updated_at) AS updated_at
)
FROM (
    SELECT *, upper(rtrim(status, ' ')) IN ('PLACED', 'CONFIRMED') AND order_date < TIMESTAMP '2026-06-01' AS stale
    FROM latest_orders
)
