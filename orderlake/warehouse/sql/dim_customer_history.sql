WITH moments AS (
    SELECT customer_id, trim(c.full_name, ' ') AS full_name, lower(trim(c.email, ' ')) AS email,
           upper(c.country) AS country, segment, updated_at
    FROM bronze_customers c
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY c.full_name DESC NULLS LAST, c.email DESC NULLS LAST,
                 c.country DESC NULLS LAST, segment DESC NULLS LAST
    ) = 1
), openings AS (
    SELECT *
    FROM moments
    QUALIFY [full_name, email, country, segment] IS DISTINCT FROM
            lag([full_name, email, country, segment]) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, full_name, email, country, segment,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
