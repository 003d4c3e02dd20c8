WITH duties AS (
    SELECT head_emp_id AS emp_id, 'head' AS duty FROM departments
    UNION
    SELECT manager_id, 'manager' FROM employees
)
SELECT emp_id, if(count(*) = 2, 'head_and_manager', min(duty) || '_only') AS role, full_name
FROM duties
LEFT JOIN (${named_staff}) USING (emp_id)
WHERE emp_id IS NOT NULL
GROUP BY emp_id, full_name
