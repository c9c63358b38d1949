SELECT order_id, count(order_item_id) AS item_count,
       coalesce(sum(quantity * unit_price::DECIMAL(21, 2)), 0)::DECIMAL(31, 2) AS item_total
FROM silver_orders
LEFT JOIN silver_order_items USING (order_id)
GROUP BY order_id
