SELECT order_id, customer_id, order_date, upper(status) AS status, updated_at
FROM latest_orders
