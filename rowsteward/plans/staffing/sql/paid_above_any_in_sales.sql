SELECT emp_id, full_name, salary
FROM (${named_staff})
QUALIFY salary > min(salary) FILTER (department = 'Sales') OVER ()
