SELECT grantee, object_id, privilege, schema_name, object_name, max(seq) AS granted_seq
FROM (${covered_objects})
GROUP BY ALL
HAVING arg_max(action, seq) = 'grant'
