SELECT emp_id, if(status = 'Inactive', 'employee_archive', 'employees') AS stored_in,
       first_name, last_name, salary, hire_date, status
FROM employees
