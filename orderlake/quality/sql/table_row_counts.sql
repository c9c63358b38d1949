SELECT 'customers' AS tbl, count(*) AS row_count, count(DISTINCT customer_id) AS records, max(updated_at) AS last_change
FROM bronze_customers
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), max(updated_at) FROM bronze_products
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id), max(updated_at) FROM bronze_orders
UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_item_id), max(updated_at) FROM bronze_order_items
UNION ALL SELECT 'payments', count(*), count(DISTINCT payment_id), max(updated_at) FROM bronze_payments
