SELECT grantee AS member_name, granted AS role_name,
       arg_max(action, seq) = 'grant' AS in_force,
       max(seq) AS last_seq,
       count(DISTINCT seq) AS statements
FROM access_log
WHERE kind = 'membership' AND action IN ('grant', 'revoke')
GROUP BY ALL
