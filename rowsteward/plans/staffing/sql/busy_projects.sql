SELECT project_name,
       sum(hours_worked)::DECIMAL(20, 1) AS total_hours,
       count(DISTINCT employee_id) AS employee_count
FROM assignments
JOIN projects USING (project_id)
GROUP BY ALL
HAVING total_hours > 150
