WITH days AS (
    SELECT d::DATE AS full_date, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) calendar(d)
    LEFT JOIN dated_sales ON live AND order_date::DATE = d
    GROUP BY d
)
SELECT full_date, revenue,
       (SELECT sum(e.revenue) FROM days e
        WHERE e.full_date BETWEEN d.full_date - 6 AND d.full_date)::DECIMAL(20, 2) AS revenue_7d,
       (SELECT sum(e.revenue) FROM days e
        WHERE e.full_date BETWEEN date_trunc('year', d.full_date) AND d.full_date)::DECIMAL(20, 2) AS revenue_ytd,
       (SELECT e.revenue FROM days e WHERE e.full_date = d.full_date - INTERVAL 1 YEAR) AS revenue_prior_year
FROM days d
