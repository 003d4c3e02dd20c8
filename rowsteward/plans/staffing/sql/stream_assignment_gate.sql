SELECT * FROM (
    SELECT assignment_id, employee_id, project_id,
           employee_id IS NOT NULL AND employee_id NOT IN (SELECT emp_id FROM employees)
               AS unknown_employee,
           project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
               AS unknown_project
    FROM assignments
)
WHERE unknown_employee OR unknown_project
