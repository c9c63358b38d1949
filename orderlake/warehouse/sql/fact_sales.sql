SELECT order_id, customer_id, strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
       amount, currency, status AS order_status, payment_status
FROM silver_orders
LEFT JOIN silver_payments USING (order_id)
