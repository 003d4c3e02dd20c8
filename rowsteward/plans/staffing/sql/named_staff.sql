SELECT *, first_name || ' ' || last_name AS full_name, full_name AS emp_name FROM employees
