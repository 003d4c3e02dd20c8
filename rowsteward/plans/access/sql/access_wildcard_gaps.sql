WITH standing AS (
    SELECT grantee, schema_name, privilege, max(seq) AS wildcard_seq
    FROM (${privilege_statements})
    WHERE object_name IS NULL
    GROUP BY ALL
    HAVING arg_max(action, seq) = 'grant'
)
SELECT grantee, object_id, privilege, wildcard_seq
FROM standing
JOIN db_objects USING (schema_name)
ANTI JOIN (${covered_objects}) USING (grantee, object_id, privilege)
