WITH staff AS (${named_staff})
SELECT 'recent_hire' AS selection, emp_id, full_name FROM staff WHERE hire_date > DATE '2020-01-01'
UNION ALL
SELECT 'mid_salary', emp_id, full_name FROM staff WHERE salary BETWEEN 60000 AND 70000
UNION ALL
SELECT 'surname', emp_id, full_name FROM staff WHERE starts_with(last_name, 'S') OR last_name = 'J'
UNION ALL
SELECT 'managed_it', emp_id, full_name FROM staff WHERE manager_id IS NOT NULL AND department = 'IT'
UNION ALL
SELECT 'departed', emp_id, full_name FROM staff WHERE status IN ('Inactive', 'Terminated')
