WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM bronze_customers
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
), smallest (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION ALL
    SELECT u.customer_id, min(offer)
    FROM (SELECT address, min(group_id) AS offer FROM smallest JOIN uses USING (customer_id) GROUP BY address)
    JOIN uses u USING (address)
    JOIN recurring.smallest known ON known.customer_id = u.customer_id AND offer < known.group_id
    GROUP BY u.customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM smallest
