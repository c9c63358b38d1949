WITH gaps AS (
    SELECT lag(order_id) OVER (ORDER BY order_id) + 1 AS gap_start, order_id - 1 AS gap_end
    FROM silver_orders
    QUALIFY gap_start <= gap_end
), mentioned AS (
    SELECT order_id FROM bronze_order_items UNION SELECT order_id FROM bronze_payments
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, count(order_id) AS referenced_ids
FROM gaps
LEFT JOIN mentioned ON order_id BETWEEN gap_start AND gap_end
GROUP BY ALL
