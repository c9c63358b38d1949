SELECT product_id, trim(p.product_name, ' ') AS product_name, category, unit_price
FROM bronze_products p
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_at DESC, p.product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC
) = 1
