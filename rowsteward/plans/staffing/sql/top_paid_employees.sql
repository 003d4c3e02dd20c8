SELECT emp_id, row_number() OVER (ORDER BY salary DESC, emp_id)::INTEGER AS sort_no,
       full_name, salary
FROM (${named_staff})
WHERE salary IS NOT NULL
QUALIFY sort_no <= 100
