SELECT c.* EXCLUDE (committed_at), run_no, updated_at <= mark AS recovered
FROM payment_changes c
JOIN (
    VALUES (1, TIMESTAMP '1900-01-01', TIMESTAMP '2026-06-28'), (2, TIMESTAMP '2026-06-28', TIMESTAMP '2026-06-29'),
           (3, TIMESTAMP '2026-06-29', TIMESTAMP '2026-06-30'), (4, TIMESTAMP '2026-06-30', TIMESTAMP '2026-07-01')
) runs (run_no, mark, run_time)
  ON committed_at <= run_time AND updated_at > mark - INTERVAL 2 HOUR AND updated_at <= run_time
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY run_no) = 1
