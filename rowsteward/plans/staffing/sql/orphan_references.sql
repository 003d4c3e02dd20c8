WITH links (child_column, parent, id) AS (
    SELECT 'employees.dept_id', 'departments', dept_id FROM employees
    UNION ALL SELECT 'projects.dept_id', 'departments', dept_id FROM projects
    UNION ALL SELECT 'employees.manager_id', 'employees', manager_id FROM employees
    UNION ALL SELECT 'departments.head_emp_id', 'employees', head_emp_id FROM departments
    UNION ALL SELECT 'assignments.employee_id', 'employees', employee_id FROM assignments
    UNION ALL SELECT 'assignments.project_id', 'projects', project_id FROM assignments
), known (parent, id) AS (
    SELECT 'departments', dept_id FROM departments
    UNION ALL SELECT 'employees', emp_id FROM employees
    UNION ALL SELECT 'projects', project_id FROM projects
)
SELECT child_column, id AS missing_id, count(*) AS row_count
FROM links
ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
