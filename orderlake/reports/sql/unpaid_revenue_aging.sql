SELECT rtrim(s.payment_status, ' ') AS payment_status, upper(rtrim(s.currency, ' ')) AS currency,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            ELSE '0-30' END AS age_bucket,
       count(*) AS orders, sum(s.amount)::DECIMAL(20, 2) AS amount
FROM (SELECT *, DATE '2026-07-01' - order_date::DATE AS age FROM dated_sales) s
WHERE live AND paid IS NOT TRUE
GROUP BY 1, 2, 3
