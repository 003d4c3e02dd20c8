WITH staff AS (
    SELECT emp_id, dept_id, salary FROM employees
    UNION BY NAME
    SELECT change_no,
           if('dept_id' IN set_columns, dept_id, NULL) AS dept_id,
           if('salary' IN set_columns, salary, 40000) AS salary
    FROM employee_changes
    WHERE op = 'insert' AND emp_id IS NULL
), work AS (FROM projects)
SELECT dept_id, dept_name,
       (SELECT count(*) FROM employees WHERE dept_id = summary.dept_id) AS stale_employees,
       total_employees, total_salaries, total_projects, total_project_budget
FROM (${summary_of_staff_and_work}) AS summary
