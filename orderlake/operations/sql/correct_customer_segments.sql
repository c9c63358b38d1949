SELECT customer_id, full_name, email, country, coalesce(proper, c.segment) AS segment, created_at,
       if(proper <> c.segment, TIMESTAMP '2026-07-01', updated_at) AS updated_at
FROM (
    SELECT *, CASE upper(trim(segment, ' ')) WHEN 'BUSINESS' THEN 'Business' WHEN 'LEISURE' THEN 'Leisure' END AS proper
    FROM latest_customers
) c
