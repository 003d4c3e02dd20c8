WITH patches AS (
    SELECT DISTINCT ON (emp_id) emp_id, change_no, manager_id
    FROM employee_changes
    WHERE op = 'update' AND 'manager_id' IN set_columns
    ORDER BY change_no DESC
)
SELECT emp_id,
       employees.manager_id AS old_manager_id,
       if(change_no IS NULL, employees.manager_id, patches.manager_id) AS new_manager_id,
       change_no IS NOT NULL AS patched
FROM employees
LEFT JOIN patches USING (emp_id)
