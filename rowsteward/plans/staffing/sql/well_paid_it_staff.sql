WITH staff AS (${named_staff})
SELECT emp_id, full_name, salary FROM staff WHERE department = 'IT'
INTERSECT
SELECT emp_id, full_name, salary FROM staff WHERE salary > 65000
