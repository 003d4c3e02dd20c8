SELECT * FROM (${staff_department_coverage}) WHERE emp_id IS NOT NULL
