SELECT emp_id, salary AS snapshot_salary, round(salary * 1.10, 2)::DECIMAL(12, 2) AS current_salary
FROM employees
WHERE department = 'IT'
