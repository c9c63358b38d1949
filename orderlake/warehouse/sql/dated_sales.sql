SELECT f.*, o.order_date,
       rtrim(f.order_status, ' ') <> 'CANCELLED' AS live,
       rtrim(f.payment_status, ' ') = 'PAID' AS paid
FROM fact_sales f
JOIN silver_orders o USING (order_id)
