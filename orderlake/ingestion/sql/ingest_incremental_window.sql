SELECT *
FROM bronze_orders
WHERE updated_at <= TIMESTAMP '2026-07-01'
  AND updated_at > coalesce(
      (SELECT last_watermark FROM watermark_control WHERE object_name = 'orders'), TIMESTAMP '1900-01-01'
  )
