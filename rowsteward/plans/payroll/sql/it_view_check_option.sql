SELECT DISTINCT change_no, op, emp_id, CASE
    WHEN op = 'update' AND NOT EXISTS (FROM employees WHERE emp_id = c.emp_id AND dept_id = 101)
        THEN 'not_visible'
    WHEN 'dept_id' IN set_columns THEN if(dept_id = 101, 'accepted', 'rejected')
    ELSE if(op = 'update', 'accepted', 'rejected')
END AS verdict
FROM employee_changes AS c
WHERE op IN ('insert', 'update')
