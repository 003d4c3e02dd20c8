SELECT emp_id, dept_id, emp_name, dept_name, location
FROM (${named_staff})
NATURAL JOIN departments
