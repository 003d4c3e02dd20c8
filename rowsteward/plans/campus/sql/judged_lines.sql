-- Every line with its verdict, and with its stored field texts in the list "f".
WITH shaped AS (
    SELECT line_no,
           arg_min(name, place) FILTER (NOT fits) AS bad_column,
           if(bool_and(fits), list(stored ORDER BY place), NULL) AS f
    FROM (${dump_fields})
    GROUP BY line_no
)
SELECT line_no, table_name, bad_column, f, f[1]::BIGINT AS record_key,
       CASE
           WHEN table_name NOT IN
               ('students', 'professors', 'courses', 'class_schedule', 'student_records')
               THEN 'unknown_table'
           WHEN bad_column IS NOT NULL THEN 'bad_value'
           WHEN f IS NULL THEN 'bad_shape'
           WHEN line_no > min(line_no) OVER (PARTITION BY table_name, record_key)
               THEN 'duplicate_key'
           ELSE 'loaded'
       END AS verdict
FROM campus_dump
LEFT JOIN shaped USING (line_no)
