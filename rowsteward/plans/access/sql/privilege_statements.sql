-- Each grant and revoke, once for every single privilege that it is about.
SELECT seq, action, grantee, privilege, schema_name, object_name
FROM access_log
JOIN (${privilege_names}) ON granted IN (privilege, 'ALL')
WHERE kind = 'privilege' AND action IN ('grant', 'revoke')
