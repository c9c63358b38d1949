SELECT date_key // 100 AS year_month, upper(rtrim(s.currency, ' ')) AS currency, count(*) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS total_revenue, (sum(amount) FILTER (paid))::DECIMAL(20, 2) AS paid_revenue
FROM dated_sales s
WHERE live AND amount IS NOT NULL
GROUP BY 1, 2
