SELECT *
FROM bronze_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST,
             country DESC NULLS LAST, segment DESC NULLS LAST, created_at DESC
) = 1
