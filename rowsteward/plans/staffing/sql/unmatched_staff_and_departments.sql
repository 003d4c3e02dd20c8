SELECT emp_id, dept_dept AS dept_id,
       if(emp_id IS NULL, 'Department without employees', 'Employees without department')
           AS record_status,
       emp_name, dept_name
FROM (${staff_department_coverage})
WHERE emp_id IS NULL OR dept_dept IS NULL
