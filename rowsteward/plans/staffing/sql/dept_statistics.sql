WITH pooled AS (
    SELECT dept_name, count(emp_id) AS staff,
           avg(salary) AS mean, max(salary) AS highest, min(salary) AS lowest
    FROM departments
    LEFT JOIN employees USING (dept_id)
    GROUP BY ALL
)
SELECT dept_name, staff AS employee_count, coalesce(mean, 0) AS avg_salary,
       coalesce(highest, 0)::DECIMAL(10, 2) AS max_salary,
       coalesce(lowest, 0)::DECIMAL(10, 2) AS min_salary
FROM pooled
