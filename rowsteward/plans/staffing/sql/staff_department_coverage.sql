SELECT emp_id, emp_name, staff.dept_id AS emp_dept, departments.dept_id AS dept_dept, dept_name
FROM (${named_staff}) AS staff
FULL JOIN departments ON staff.dept_id = departments.dept_id
