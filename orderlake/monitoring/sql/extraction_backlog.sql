WITH marks AS (
    SELECT object_name, coalesce(last_watermark, TIMESTAMP '1900-01-01') AS last_watermark
    FROM (VALUES ('customers'), ('orders'), ('payments')) sources (object_name)
    LEFT JOIN watermark_control USING (object_name)
), changes AS (
    SELECT 'customers' AS tbl, updated_at FROM bronze_customers
    UNION ALL SELECT 'orders', updated_at FROM bronze_orders
    UNION ALL SELECT 'payments', updated_at FROM bronze_payments
)
SELECT object_name, last_watermark,
       (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(last_watermark)) / 3.6e9 AS hours_behind,
       count(updated_at) AS waiting_rows, min(updated_at) AS oldest_change
FROM marks
LEFT JOIN changes ON tbl = object_name AND updated_at > last_watermark AND updated_at <= TIMESTAMP '2026-07-01'
GROUP BY object_name, last_watermark
