WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(2025, min(year(order_date))), 1, 1),
        make_date(greatest(2026, max(year(order_date))), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM bronze_orders
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::INTEGER AS year,
       month(d)::INTEGER AS month, monthname(d) AS month_name, day(d)::INTEGER AS day,
       dayname(d) AS day_of_week, quarter(d)::INTEGER AS quarter
FROM days
