WITH loads AS (
    SELECT *, upper(rtrim(status, ' ')) = 'SUCCESS' AS good, row_number() OVER w AS turn,
           lead(start_time) OVER w AS next_start
    FROM load_audit
    WINDOW w AS (PARTITION BY object_name ORDER BY start_time, audit_id)
), bad AS (
    SELECT *, turn - row_number() OVER (PARTITION BY object_name ORDER BY turn) AS stretch
    FROM loads
    WHERE NOT good
)
SELECT first(audit_id ORDER BY turn) AS first_audit_id, object_name, min(start_time) AS started_at,
       count(*) AS bad_loads,
       last(error_message ORDER BY turn) FILTER (error_message IS NOT NULL) AS last_error,
       last(next_start ORDER BY turn) AS recovered_at
FROM bad
GROUP BY object_name, stretch
