SELECT emp_id, project_id, emp_name, dept_name, project_name
FROM (${named_staff})
JOIN departments USING (dept_id)
JOIN projects USING (dept_id)
