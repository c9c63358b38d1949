SELECT *
FROM (
    VALUES ('customers', (SELECT count(*) FROM bronze_customers)),
           ('products', (SELECT count(*) FROM bronze_products)),
           ('orders', (SELECT count(*) FROM bronze_orders)),
           ('order_items', (SELECT count(*) FROM bronze_order_items)),
           ('payments', (SELECT count(*) FROM bronze_payments))
) counts (tbl, row_count)
