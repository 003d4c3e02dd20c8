WITH used AS (SELECT emp_id FROM employees UNION ALL SELECT emp_id FROM employee_changes)
SELECT change_no,
       (SELECT coalesce(max(emp_id), 0) FROM used) + row_number() OVER (ORDER BY change_no)
           AS emp_id,
       first_name || ' ' || last_name AS full_name,
       department, dept_id, salary, hire_date, status
FROM (${inserted_rows}) AS hire
WHERE hire.emp_id IS NULL
