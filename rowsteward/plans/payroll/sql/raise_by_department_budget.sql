WITH names AS (
    SELECT dept_name AS department, count(*) AS found, max(budget) AS budget
    FROM departments
    GROUP BY ALL
)
SELECT emp_id,
       CASE WHEN found > 1 THEN 'ambiguous' WHEN budget > 100000 THEN 'high' ELSE 'standard' END
           AS outcome,
       salary AS old_salary,
       round(salary * MAP {'ambiguous': 1.00, 'high': 1.10, 'standard': 1.05}[outcome], 2)
           ::DECIMAL(12, 2) AS new_salary
FROM employees
LEFT JOIN names USING (department)
