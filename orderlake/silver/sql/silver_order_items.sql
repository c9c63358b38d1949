SELECT order_item_id, order_id, product_id, quantity, unit_price
FROM bronze_order_items
GROUP BY ALL
