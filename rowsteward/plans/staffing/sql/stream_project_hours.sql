SELECT project_id, date_trunc('month', assignment_date)::DATE AS work_month, project_name,
       count(*) AS entries,
       sum(hours_worked)::DECIMAL(20, 1) AS total_hours,
       max(recorded_at) AS last_recorded_at
FROM assignments
JOIN projects USING (project_id)
GROUP BY ALL
