WITH members AS (
    SELECT principal_id AS member_principal_id, principal_name AS user_name, type_desc FROM db_principals
), roles AS (
    SELECT principal_id AS role_principal_id, principal_name AS role_name FROM db_principals
)
SELECT user_name, type_desc, role_name
FROM db_role_members
NATURAL JOIN members
NATURAL JOIN roles
