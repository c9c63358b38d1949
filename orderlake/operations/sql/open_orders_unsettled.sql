SELECT *
FROM fact_sales
WHERE rtrim(order_status, ' ') IN ('PLACED', 'CONFIRMED') AND rtrim(payment_status, ' ') <> 'PAID'
