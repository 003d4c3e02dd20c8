-- Each statement, once for every object that it covers.
SELECT seq, action, grantee, privilege, o.object_id, o.schema_name, o.object_name
FROM (${privilege_statements}) AS s
JOIN db_objects AS o ON o.schema_name = s.schema_name
WHERE coalesce(s.object_name, o.object_name) = o.object_name AND created_seq < seq
