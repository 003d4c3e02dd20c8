SELECT record_key AS professor_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
       f[5] AS office_number, f[6]::DATE AS hire_date, f[7]::DECIMAL(12, 2) AS salary,
       f[8]::BOOLEAN AS is_tenured, TRY_CAST(f[9] AS SMALLINT) AS years_experience,
       NULL::VARCHAR AS department_code, NULL::VARCHAR AS research_area,
       NULL::DATE AS last_promotion_date, NULL::BIGINT AS department_id,
       coalesce(f[9]::INTEGER NOT BETWEEN -32768 AND 32767, false) AS blocks_migration
FROM (${judged_lines})
WHERE table_name = 'professors' AND verdict = 'loaded'
