WITH staff AS (${named_staff})
SELECT emp_id, full_name, salary FROM staff WHERE salary > 65000
UNION
SELECT emp_id, full_name, salary FROM staff WHERE hire_date > DATE '2020-01-01'
