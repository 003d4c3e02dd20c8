SELECT record_key AS record_id, f[2]::BIGINT AS student_id, f[3]::BIGINT AS course_id,
       f[4] AS semester, f[5]::INTEGER AS year, f[6] AS grade,
       f[7]::DECIMAL(4, 1) AS attendance_percentage,
       make_timestamp(epoch_us(f[8]::TIMESTAMPTZ)) AS submitted_utc,
       0::DECIMAL(3, 1) AS extra_credit_points, NULL::DATE AS final_exam_date
FROM (${judged_lines})
WHERE table_name = 'student_records' AND verdict = 'loaded'
