WITH held AS (${held_roles_and_attributes}), roles AS (
    SELECT grantee AS role_name FROM access_log
    UNION SELECT granted FROM access_log WHERE kind = 'membership' AND action IN ('grant', 'revoke')
    UNION SELECT owner_role FROM db_objects
)
SELECT role_name,
       count(*) FILTER (granted = 'LOGIN') > 0 AS can_login,
       count(*) FILTER (granted = 'CREATEDB') > 0 AS can_create_db,
       count(*) FILTER (granted = 'CREATEROLE') > 0 AS can_create_role,
       count(*) FILTER (granted = 'SUPERUSER') > 0 AS is_superuser,
       (SELECT count(*) FROM held WHERE kind = 'membership' AND granted = role_name)
           AS direct_members,
       (SELECT count(*) FROM db_objects WHERE owner_role = role_name) AS owned_objects
FROM roles
LEFT JOIN held ON kind = 'attribute' AND grantee = role_name
WHERE NOT starts_with(role_name, 'pg_')
GROUP BY role_name
