SELECT row_number() OVER (ORDER BY dept_name, emp_name, dept_id, emp_id, project_id) AS sort_no,
       dept_id, emp_id, project_id, dept_name, emp_name, salary, project_name, projects.budget
FROM departments
LEFT JOIN (${named_staff}) USING (dept_id)
LEFT JOIN projects USING (dept_id)
