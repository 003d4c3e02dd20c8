SELECT 'departments' AS table_name, dept_id AS removed_id, dept_name AS removed_name
FROM departments
ANTI JOIN projects USING (dept_id)
UNION ALL
SELECT 'projects', project_id, project_name FROM projects WHERE end_date < DATE '2023-01-01'
