WITH RECURSIVE links (member, role) AS (
    SELECT member_principal_id, role_principal_id
    FROM db_role_members
    WHERE member_principal_id IN (SELECT principal_id FROM db_principals)
), holders (member, role_name) AS (
    SELECT member, principal_name FROM links JOIN db_principals ON principal_id = role
    UNION
    SELECT l.member, h.role_name FROM holders h JOIN links l ON l.role = h.member
), users AS (
    SELECT principal_id, principal_name,
           principal_id IN (SELECT member FROM holders WHERE role_name = 'db_owner') AS is_owner,
           principal_id IN (SELECT member FROM holders WHERE role_name = 'reporting_role') AS reports
    FROM db_principals
    WHERE type_desc IS DISTINCT FROM 'DATABASE_ROLE'
), callers AS (
    SELECT *, CASE WHEN is_owner THEN 'CLEAR' WHEN reports THEN 'DENIED' ELSE 'MASKED' END AS email_access,
           principal_id IN (
               SELECT member FROM links JOIN db_principals r ON r.principal_id = role WHERE r.principal_name = 'db_owner'
           ) AS is_direct
    FROM users
)
SELECT principal_id, principal_name, email_access, customer_id, country, segment,
       CASE email_access WHEN 'CLEAR' THEN email WHEN 'MASKED' THEN left(email, 1) || 'XXX@XXXX.com' END AS email,
       coalesce(orders, 0) AS orders, revenue
FROM (FROM callers QUALIFY row_number() OVER (PARTITION BY email_access, is_direct ORDER BY principal_id) = 1)
JOIN silver_customers ON is_owner OR rtrim(country, ' ') = 'AE'
LEFT JOIN (
    SELECT customer_id, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM dated_sales WHERE live GROUP BY customer_id
) USING (customer_id)
