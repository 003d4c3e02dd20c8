SELECT emp_id,
       CASE
           WHEN status = 'Terminated' THEN 'terminated'
           WHEN salary < 40000 AND hire_date > DATE '2023-01-01' AND department IS NULL
               THEN 'unplaced_recent'
           WHEN salary IS NULL OR department IS NULL THEN 'incomplete'
           WHEN hire_date < DATE '2020-01-01' THEN 'hired_before_2020'
       END AS reason,
       first_name, last_name, department, salary, hire_date, status
FROM employees
WHERE reason IS NOT NULL
