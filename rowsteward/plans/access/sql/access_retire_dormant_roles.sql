WITH roles AS (${access_role_directory}), to_revoke AS (
    SELECT grantee, kind, granted FROM (${held_roles_and_attributes})
    UNION
    SELECT grantee, 'privilege', schema_name FROM (${access_net_grants})
)
SELECT role_name,
       owned_objects AS reassigned_objects,
       (SELECT count(*) FROM to_revoke WHERE grantee = role_name) AS revokes
FROM roles
WHERE reassigned_objects + revokes > 0
    AND NOT can_login AND role_name <> 'custodian' AND role_name NOT IN (
    SELECT role_name
    FROM (${access_role_closure})
    WHERE member_name IN (SELECT role_name FROM roles WHERE can_login)
        OR starts_with(member_name, 'pg_')
)
