SELECT dept_id, emp_id, dept_name, emp_name
FROM departments
LEFT JOIN (${named_staff}) USING (dept_id)
