SELECT record_key AS student_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
       f[5] AS phone, f[6]::DATE AS date_of_birth, f[7]::DATE AS enrollment_date,
       f[8]::DECIMAL(3, 2) AS gpa, f[9]::BOOLEAN AS is_active, f[10]::SMALLINT AS graduation_year,
       NULL::VARCHAR AS middle_name, 'ACTIVE' AS student_status, NULL::BIGINT AS advisor_id
FROM (${judged_lines})
WHERE table_name = 'students' AND verdict = 'loaded'
