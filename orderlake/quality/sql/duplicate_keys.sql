WITH keyed (tbl, key_id, version_time, content) AS (
    SELECT 'bronze_customers', customer_id, updated_at, t::VARCHAR FROM bronze_customers t
    UNION ALL SELECT 'bronze_orders', order_id, updated_at, t::VARCHAR FROM bronze_orders t
    UNION ALL SELECT 'bronze_payments', payment_id, updated_at, t::VARCHAR FROM bronze_payments t
    UNION ALL SELECT 'bronze_products', product_id, NULL, t::VARCHAR FROM bronze_products t
    UNION ALL SELECT 'bronze_order_items', order_item_id, NULL, t::VARCHAR FROM bronze_order_items t
    UNION ALL SELECT 'silver_order_items', order_item_id, NULL, t::VARCHAR FROM silver_order_items t
)
SELECT tbl, key_id, version_time, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING row_count > 1
