SELECT project_name, sum(hours_worked)::DECIMAL(20, 1) AS total_hours
FROM assignments
JOIN projects USING (project_id)
GROUP BY ALL
