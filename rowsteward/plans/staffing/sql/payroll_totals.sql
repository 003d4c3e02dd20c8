SELECT max(salary) AS max_salary,
       min(salary) AS min_salary,
       sum(salary)::DECIMAL(24, 2) AS total_payroll
FROM employees
