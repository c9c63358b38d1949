SELECT audit_id, object_name, if(watermark_from > covered_to, 'GAP', 'OVERLAP') AS kind, covered_to, watermark_from
FROM (
    SELECT *, max(watermark_to) OVER (
        PARTITION BY object_name ORDER BY start_time, audit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_to
    FROM load_audit
    WHERE upper(rtrim(status, ' ')) = 'SUCCESS' AND watermark_from IS NOT NULL AND watermark_to IS NOT NULL
)
WHERE watermark_from <> covered_to
