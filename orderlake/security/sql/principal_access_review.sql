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
)
SELECT principal_id, principal_name, is_owner,
       CASE WHEN is_owner THEN 'CLEAR' WHEN reports THEN 'DENIED' ELSE 'MASKED' END AS email_access,
       (SELECT count(*) FROM silver_customers WHERE is_owner OR rtrim(country, ' ') = 'AE') AS visible_customers
FROM users
