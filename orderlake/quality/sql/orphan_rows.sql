WITH orphans (foreign_key, child_id, parent_id) AS (
    SELECT 'orders.customer_id', order_id, customer_id
    FROM bronze_orders ANTI JOIN bronze_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items.order_id', order_item_id, order_id
    FROM bronze_order_items ANTI JOIN bronze_orders USING (order_id)
    UNION ALL
    SELECT 'order_items.product_id', order_item_id, product_id
    FROM bronze_order_items ANTI JOIN bronze_products USING (product_id)
    UNION ALL
    SELECT 'payments.order_id', payment_id, order_id
    FROM bronze_payments ANTI JOIN bronze_orders USING (order_id)
)
SELECT foreign_key, child_id, parent_id, count(*) AS row_count
FROM orphans
GROUP BY ALL
