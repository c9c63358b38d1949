WITH totals AS (
    SELECT order_id, amount, coalesce(sum(quantity * unit_price::DECIMAL(21, 2)), 0)::DECIMAL(31, 2) AS item_total
    FROM fact_sales
    LEFT JOIN silver_order_items USING (order_id)
    GROUP BY ALL
)
SELECT *, (amount - item_total)::DECIMAL(31, 2) AS difference,
       (SELECT count(DISTINCT payment_id) FROM bronze_payments p WHERE p.order_id = t.order_id) AS payments
FROM totals t
WHERE amount <> item_total
