WITH RECURSIVE links (member, role) AS (
    SELECT member_principal_id, role_principal_id
    FROM db_role_members
    WHERE member_principal_id IN (SELECT principal_id FROM db_principals)
      AND role_principal_id IN (SELECT principal_id FROM db_principals)
), reached (member, role, depth) USING KEY (member, role) AS (
    SELECT member, role, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.member, l.role, r.depth + 1
    FROM reached r
    JOIN links l ON l.member = r.role
    ANTI JOIN recurring.reached known ON known.member = r.member AND known.role = l.role
)
SELECT member AS member_principal_id, role AS role_principal_id, principal_name AS role_name, depth
FROM reached
JOIN db_principals ON principal_id = role
WHERE member <> role
