SELECT kind, grantee, granted
FROM access_log
WHERE kind IN ('membership', 'attribute') AND action IN ('grant', 'revoke')
GROUP BY ALL
HAVING arg_max(action, seq) = 'grant'
