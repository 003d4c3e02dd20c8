SELECT emp_id, emp_name, salary, dept_name, location,
       CASE WHEN salary > 60000 THEN 'high' WHEN salary > 50000 THEN 'medium' ELSE 'Standard' END
           AS salary_grade
FROM (${named_staff})
JOIN departments USING (dept_id)
