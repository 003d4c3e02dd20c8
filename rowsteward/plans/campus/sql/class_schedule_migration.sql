SELECT record_key AS schedule_id, f[2]::BIGINT AS course_id, f[3]::BIGINT AS professor_id,
       f[4] AS classroom, f[5]::DATE AS class_date,
       epoch(f[6]::TIME)::INTEGER AS start_seconds, epoch(f[7]::TIME)::INTEGER AS end_seconds,
       NULL::INTEGER AS room_capacity, NULL::VARCHAR AS session_type,
       NULL::VARCHAR AS equipment_needed
FROM (${judged_lines})
WHERE table_name = 'class_schedule' AND verdict = 'loaded'
