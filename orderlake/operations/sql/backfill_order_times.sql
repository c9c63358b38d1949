SELECT * REPLACE (order_date AS created_at, order_date AS updated_at)
FROM latest_orders
