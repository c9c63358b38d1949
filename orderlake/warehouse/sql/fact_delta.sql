SELECT f.*
FROM fact_sales f
JOIN silver_orders o USING (order_id)
LEFT JOIN silver_payments p USING (order_id)
WHERE greatest(o.updated_at, p.updated_at) >= TIMESTAMP '2026-06-30'
