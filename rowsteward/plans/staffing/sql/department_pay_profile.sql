-- DuckDB divides decimals as doubles, so the mean is rounded in whole cents.
WITH pay AS (
    SELECT department, count(*) AS total_employees,
           (sum(salary) * 100)::BIGINT AS cents, count(salary) AS n,
           max(salary) AS greatest_salary, min(salary) AS least_salary
    FROM employees
    GROUP BY department
), leaders AS (
    SELECT DISTINCT ON (department) department, emp_id, full_name
    FROM (${named_staff})
    ORDER BY salary DESC NULLS FIRST, emp_id
)
SELECT department, total_employees,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS avg_salary,
       emp_id AS highest_paid_id, full_name AS highest_paid_employee,
       greatest_salary, least_salary
FROM pay
LEFT JOIN leaders USING (department)
