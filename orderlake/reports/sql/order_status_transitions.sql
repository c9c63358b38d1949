WITH moments AS (
    SELECT order_id, updated_at, upper(rtrim(status, ' ')) AS to_status
    FROM bronze_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at ORDER BY customer_id DESC, order_date DESC, status DESC NULLS LAST
    ) = 1
), stretches AS (
    SELECT *, lag(to_status) OVER (PARTITION BY order_id ORDER BY updated_at) AS from_status
    FROM moments
    WHERE to_status IS NOT NULL
    QUALIFY from_status IS DISTINCT FROM to_status
), moves AS (
    SELECT *,
           epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER (PARTITION BY order_id ORDER BY updated_at) AS micros
    FROM stretches
)
SELECT from_status, to_status, count(*) AS transitions, avg(micros) / 3.6e9 AS avg_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
