SELECT emp_id, full_name, department
FROM (${named_staff})
WHERE emp_id NOT IN (SELECT manager_id FROM employees WHERE manager_id IS NOT NULL)
