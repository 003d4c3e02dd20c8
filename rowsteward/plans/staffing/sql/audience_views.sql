WITH staff AS (SELECT emp_id, emp_name, salary, dept_id FROM (${named_staff}))
SELECT 'hr_employee_view' AS view_name, * FROM staff WHERE dept_id = 102
UNION ALL BY NAME
SELECT 'finance_employee_view' AS view_name, * EXCLUDE (dept_id) FROM staff
UNION ALL BY NAME
SELECT 'high_earners' AS view_name, emp_id, emp_name, salary, dept_name
FROM staff JOIN departments USING (dept_id) WHERE salary > 55000
UNION ALL BY NAME
SELECT 'temp_view' AS view_name, * FROM staff WHERE salary < 50000
