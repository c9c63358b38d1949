WITH cells AS (
    SELECT 'bronze_customers' AS tbl, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_customers)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_products)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_orders)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_order_items)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_payments)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT tbl, unnest(list_concat(own_columns, ['created_at', 'updated_at'])) AS column_name
    FROM (
        VALUES ('bronze_customers', ['customer_id', 'full_name', 'email', 'country', 'segment']),
               ('bronze_products', ['product_id', 'product_name', 'category', 'unit_price']),
               ('bronze_orders', ['order_id', 'customer_id', 'order_date', 'status']),
               ('bronze_order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price']),
               ('bronze_payments', ['payment_id', 'order_id', 'amount', 'currency', 'payment_status'])
    ) sources (tbl, own_columns)
), checked AS (
    SELECT * FROM declared LEFT JOIN (SELECT *, content IS NULL AS is_null FROM cells) USING (tbl, column_name)
), lengths (column_name, longest) AS (
    VALUES ('full_name', 100), ('email', 150), ('country', 50), ('segment', 20), ('product_name', 150),
           ('category', 50), ('status', 20), ('currency', 5), ('payment_status', 20)
), domains (column_name, allowed) AS (
    VALUES ('segment', ['BUSINESS', 'LEISURE']),
           ('status', ['PLACED', 'CONFIRMED', 'CANCELLED', 'COMPLETED']),
           ('payment_status', ['PENDING', 'PAID', 'FAILED', 'REFUNDED'])
)
SELECT tbl, column_name, 'not_null' AS rule_name, count(*) FILTER (is_null) AS violations
FROM checked GROUP BY ALL
UNION ALL
SELECT tbl, column_name, 'max_length', count(*) FILTER (length(content) > longest)
FROM checked JOIN lengths USING (column_name) GROUP BY ALL
UNION ALL
SELECT tbl, column_name, 'domain', count(*) FILTER (NOT list_contains(allowed, upper(rtrim(content, ' '))))
FROM checked JOIN domains USING (column_name) GROUP BY ALL
