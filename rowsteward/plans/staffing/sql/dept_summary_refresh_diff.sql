WITH stored AS (
    WITH staff AS (FROM employees WHERE hire_date < DATE '2025-01-01'),
         work AS (FROM projects WHERE start_date < DATE '2025-01-01')
    FROM (${summary_of_staff_and_work}) WHERE total_projects > 0
), refreshed AS (
    WITH staff AS (FROM employees),
         work AS (FROM projects WHERE end_date IS NULL OR end_date >= DATE '2023-01-01')
    FROM (${summary_of_staff_and_work}) WHERE total_projects > 0
)
SELECT dept_id, change_type, total_employees, total_salaries, total_projects, total_project_budget
FROM (
    SELECT *, if(dept_id IN (SELECT dept_id FROM stored), 'changed', 'added') AS change_type
    FROM (FROM refreshed EXCEPT FROM stored)
    UNION ALL
    SELECT *, 'removed' FROM stored ANTI JOIN refreshed USING (dept_id)
)
