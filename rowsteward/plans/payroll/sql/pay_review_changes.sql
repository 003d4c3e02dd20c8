WITH staff AS (
    SELECT emp_id, department, status, salary::DECIMAL(12, 2) AS pay,
           salary > 60000 AND hire_date < DATE '2020-01-01' AS is_senior,
           if(is_senior, 'Senior', status) AS reviewed_status
    FROM employees
)
SELECT 'senior' AS update_name, emp_id, pay AS old_salary, pay AS new_salary,
       status AS old_status, reviewed_status AS new_status
FROM staff WHERE is_senior
UNION ALL
SELECT 'sales', emp_id, pay, round(pay * 1.15, 2)::DECIMAL(12, 2), reviewed_status, 'Promoted'
FROM staff WHERE department = 'Sales'
UNION ALL
SELECT 'it', emp_id, pay, (pay + 5000)::DECIMAL(12, 2), reviewed_status, reviewed_status
FROM staff WHERE department = 'IT'
