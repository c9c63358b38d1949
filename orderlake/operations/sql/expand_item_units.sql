SELECT *, order_id || '-' || order_item_id || '-' || unit_no AS unit_label
FROM (SELECT *, unnest(generate_series(1, quantity))::INTEGER AS unit_no FROM silver_order_items)
