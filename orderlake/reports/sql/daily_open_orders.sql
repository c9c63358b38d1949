WITH moments AS (
    SELECT order_id, updated_at, upper(rtrim(status, ' ')) IN ('PLACED', 'CONFIRMED') AS is_open
    FROM bronze_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at ORDER BY customer_id DESC, order_date DESC, status DESC NULLS LAST
    ) = 1
), periods AS (
    SELECT is_open, lag(is_open, 1, false) OVER w AS was_open, updated_at::DATE AS first_day,
           coalesce(lead(updated_at::DATE) OVER w, DATE 'infinity') AS replaced_on
    FROM moments WHERE is_open IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT full_date,
       (SELECT count(*) FROM periods WHERE is_open AND NOT was_open AND first_day = full_date) AS opened,
       (SELECT count(*) FROM periods WHERE was_open AND NOT is_open AND first_day = full_date) AS closed,
       (SELECT count(*) FROM periods WHERE is_open AND first_day <= full_date AND replaced_on > full_date)
           AS open_orders
FROM (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE AS full_date FROM periods)
