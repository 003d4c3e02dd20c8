WITH stale (dept_id, stale_employees, stale_salaries, stale_projects, stale_project_budget) AS (
    WITH staff AS (FROM employees), work AS (FROM projects) FROM (${department_measures})
), fresh AS (
    WITH staff AS (
        FROM (
            SELECT dept_id, salary, status FROM (${employee_changes_merge})
            WHERE status IS DISTINCT FROM 'Inactive'
            UNION ALL
            SELECT dept_id, salary, status FROM (${inserted_rows}) WHERE emp_id IS NULL
        )
    ), work AS (FROM projects WHERE end_date IS NULL OR end_date >= DATE '2023-01-01')
    FROM (${department_measures})
)
FROM stale JOIN fresh USING (dept_id)
