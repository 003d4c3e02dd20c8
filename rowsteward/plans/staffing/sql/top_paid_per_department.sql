SELECT department,
       row_number() OVER (PARTITION BY department ORDER BY salary DESC, emp_id)::INTEGER AS place,
       emp_id, full_name, salary
FROM (${named_staff})
WHERE salary IS NOT NULL
QUALIFY place <= 3
