SELECT year(calendar_day)::INTEGER AS year, month(calendar_day)::INTEGER AS month,
       monthname(calendar_day) AS month_name, (sum(amount) FILTER (live))::DECIMAL(20, 2) AS total_revenue
FROM (SELECT *, if(year(order_date) IN (2025, 2026), order_date, NULL) AS calendar_day FROM dated_sales)
GROUP BY ALL
