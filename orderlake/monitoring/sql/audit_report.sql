SELECT object_name, count(*) AS loads,
       count(*) FILTER (state = 'SUCCESS') AS succeeded,
       count(*) FILTER (state = 'FAILED') AS failed,
       (sum(a.rows_read) FILTER (state = 'SUCCESS'))::BIGINT AS rows_read,
       (sum(a.rows_written) FILTER (state = 'SUCCESS'))::BIGINT AS rows_written,
       max(watermark_to) FILTER (state = 'SUCCESS') AS last_watermark,
       count(*) FILTER (state = 'SUCCESS' AND a.rows_read <> a.rows_written) AS uneven_loads,
       last(state ORDER BY start_time, audit_id) AS last_status
FROM (SELECT *, upper(rtrim(status, ' ')) AS state FROM load_audit) a
GROUP BY object_name
