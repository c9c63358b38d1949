SELECT s.* EXCLUDE (order_date, live, paid, calendar_day), c.full_name, c.country, c.segment,
       year(calendar_day)::INTEGER AS year, month(calendar_day)::INTEGER AS month,
       monthname(calendar_day) AS month_name
FROM (SELECT *, if(year(order_date) IN (2025, 2026), order_date, NULL) AS calendar_day FROM dated_sales) s
LEFT JOIN silver_customers c USING (customer_id)
