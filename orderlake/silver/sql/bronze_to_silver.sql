SELECT *
FROM (
    VALUES ('customers', (SELECT count(*) FROM bronze_customers), (SELECT count(*) FROM silver_customers)),
           ('products', (SELECT count(*) FROM bronze_products), (SELECT count(*) FROM silver_products)),
           ('orders', (SELECT count(*) FROM bronze_orders), (SELECT count(*) FROM silver_orders)),
           ('order_items', (SELECT count(*) FROM bronze_order_items), (SELECT count(*) FROM silver_order_items)),
           ('payments', (SELECT count(*) FROM bronze_payments), (SELECT count(*) FROM silver_payments))
) counts (tbl, bronze_rows, silver_rows)
