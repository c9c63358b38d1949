SELECT *
FROM bronze_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, customer_id DESC, order_date DESC, status DESC NULLS LAST, created_at DESC
) = 1
