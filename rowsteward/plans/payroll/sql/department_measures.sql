-- Needs the relations "staff" and "work". Each sum is multiplied by the size of the other side.
SELECT dept_id,
       coalesce(people, 0) AS total_employees,
       (coalesce(pay, 0) * coalesce(tasks, 1))::DECIMAL(38, 2) AS total_salaries,
       coalesce(tasks, 0) AS total_projects,
       (coalesce(cost, 0) * coalesce(people, 1))::DECIMAL(38, 2) AS total_project_budget
FROM departments
LEFT JOIN (SELECT dept_id, count(*) AS people, sum(salary) AS pay FROM staff GROUP BY ALL) USING (dept_id)
LEFT JOIN (SELECT dept_id, count(*) AS tasks, sum(budget) AS cost FROM work GROUP BY ALL) USING (dept_id)
