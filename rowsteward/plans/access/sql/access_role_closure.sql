WITH RECURSIVE memberships AS (
    FROM (${held_roles_and_attributes}) WHERE kind = 'membership'
), reached (member_name, role_name, depth) USING KEY (member_name, role_name) AS (
    SELECT grantee, granted, 1 FROM memberships
    UNION ALL
    SELECT member_name, granted, depth + 1
    FROM reached AS path
    JOIN memberships ON grantee = role_name
    WHERE NOT EXISTS (
        FROM recurring.reached WHERE member_name = path.member_name AND role_name = granted
    )
)
SELECT * FROM reached WHERE member_name <> role_name
