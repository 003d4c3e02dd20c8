WITH patches AS (
    SELECT DISTINCT ON (emp_id) emp_id, change_no, salary
    FROM employee_changes
    WHERE op = 'update' AND 'salary' IN set_columns
    ORDER BY change_no DESC
), newcomers AS (
    SELECT DISTINCT ON (emp_id) *
    FROM (${inserted_rows})
    ANTI JOIN employees USING (emp_id)
    WHERE emp_id IS NOT NULL
    ORDER BY change_no
)
SELECT emp_id, first_name, last_name, dept_id,
       if(change_no IS NULL, employees.salary, patches.salary) AS salary, status, hire_date,
       if(change_no IS NULL, 'unchanged', 'updated') AS effect
FROM employees
LEFT JOIN patches USING (emp_id)
UNION ALL
SELECT emp_id, first_name, last_name, dept_id, salary, 'Active', NULL, 'inserted' FROM newcomers
