SELECT *, (rank() OVER (PARTITION BY category ORDER BY revenue DESC))::INTEGER AS category_rank
FROM (
    SELECT product_id, product_name, category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           sum(quantity * i.unit_price::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
    FROM silver_order_items i
    JOIN dated_sales USING (order_id)
    LEFT JOIN silver_products USING (product_id)
    WHERE live
    GROUP BY ALL
)
