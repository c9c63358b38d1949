SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email,
       upper(country) AS country, segment, updated_at
FROM latest_customers
