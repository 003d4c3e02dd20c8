WITH privileges AS (SELECT list(privilege) FROM (${privilege_names})),
     grantable AS (
         SELECT object_id, owner_role, unnest((FROM privileges)) AS privilege FROM db_objects
     ),
     superusers AS (
         SELECT list(grantee)
         FROM (${held_roles_and_attributes})
         WHERE kind = 'attribute' AND granted = 'SUPERUSER'
     ),
     own (principal, object_id, privilege, ground) AS (
         SELECT owner_role, object_id, privilege, 2 FROM grantable
         UNION ALL
         SELECT grantee, object_id, privilege, 3 FROM (${access_net_grants})
     )
SELECT principal, object_id, privilege,
       ['superuser', 'owner', 'direct', 'inherited'][min(ground)] AS held_as
FROM (
    FROM own
    UNION ALL
    SELECT member_name, object_id, privilege, 4
    FROM (${access_role_closure}) JOIN own ON principal = role_name
    UNION ALL
    SELECT unnest((FROM superusers)), object_id, privilege, 1 FROM grantable
)
GROUP BY ALL
