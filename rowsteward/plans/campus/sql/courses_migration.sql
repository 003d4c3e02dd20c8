WITH loaded AS (
    SELECT *, coalesce(f[9]::TIMESTAMP >= TIMESTAMP '2024-01-01', false) AS loaded_after
    FROM (${judged_lines})
    WHERE table_name = 'courses' AND verdict = 'loaded'
)
SELECT record_key AS course_id, f[2] AS course_code, f[3] AS course_title, f[4] AS description,
       if(loaded_after AND string_split(line, chr(9))[5] = '\D', '3', f[5])::SMALLINT AS credits,
       f[6]::INTEGER AS max_enrollment, f[7]::DECIMAL(8, 2) AS course_fee,
       f[8]::BOOLEAN AS is_online, f[9]::TIMESTAMP AS created_at,
       NULL::BIGINT AS prerequisite_course_id, NULL::SMALLINT AS difficulty_level,
       false AS lab_required, NULL::BIGINT AS department_id, loaded_after
FROM loaded
JOIN campus_dump USING (line_no)
