SELECT i.*, f.customer_id, f.date_key, f.order_status,
       (i.quantity * i.unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS line_amount
FROM silver_order_items i
JOIN fact_sales f USING (order_id)
