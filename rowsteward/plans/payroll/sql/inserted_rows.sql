-- The row that each insert statement of the feed describes.
SELECT DISTINCT
    change_no,
    emp_id,
    if('first_name' IN set_columns, first_name, NULL) AS first_name,
    if('last_name' IN set_columns, last_name, NULL) AS last_name,
    if('email' IN set_columns, email, NULL) AS email,
    if('department' IN set_columns, department, NULL) AS department,
    if('dept_id' IN set_columns, dept_id, NULL) AS dept_id,
    if('salary' IN set_columns, salary, 40000)::DECIMAL(10, 2) AS salary,
    if('hire_date' IN set_columns, hire_date, NULL) AS hire_date,
    if('status' IN set_columns, status, 'Active') AS status,
    if('manager_id' IN set_columns, manager_id, NULL) AS manager_id,
    if('age' IN set_columns, age, NULL) AS age
FROM employee_changes
WHERE op = 'insert'
