WITH stamps (object_name, updated_at) AS (
    SELECT 'customers', updated_at FROM (SELECT DISTINCT * FROM bronze_customers)
    UNION ALL SELECT 'orders', updated_at FROM (SELECT DISTINCT * FROM bronze_orders)
    UNION ALL SELECT 'payments', updated_at FROM (SELECT DISTINCT * FROM bronze_payments)
)
SELECT audit_id, a.object_name, watermark_from, watermark_to, rows_written, count(updated_at) AS landed_rows
FROM load_audit a
LEFT JOIN stamps s ON s.object_name = a.object_name AND updated_at > watermark_from AND updated_at <= watermark_to
WHERE a.object_name IN ('customers', 'orders', 'payments') AND upper(rtrim(status, ' ')) = 'SUCCESS'
  AND watermark_from IS NOT NULL AND watermark_to IS NOT NULL
GROUP BY ALL
HAVING rows_written IS DISTINCT FROM landed_rows
