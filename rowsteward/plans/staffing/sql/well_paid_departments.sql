SELECT dept_id, dept_name, avg(salary) AS avg_salary
FROM departments
JOIN employees USING (dept_id)
GROUP BY ALL
HAVING sum(salary - 50000) > 0
