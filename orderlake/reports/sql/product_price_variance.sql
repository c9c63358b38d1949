SELECT product_id, p.unit_price AS list_price, count(*) AS items,
       count(*) FILTER (i.unit_price <> p.unit_price) AS items_off_list,
       sum(quantity * i.unit_price::DECIMAL(21, 2))::DECIMAL(31, 2) AS charged,
       sum(quantity * (i.unit_price - p.unit_price)::DECIMAL(21, 2))::DECIMAL(31, 2) AS variance
FROM silver_order_items i
JOIN silver_products p USING (product_id)
GROUP BY product_id, p.unit_price
HAVING items_off_list > 0
