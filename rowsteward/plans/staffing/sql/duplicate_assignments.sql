SELECT employee_id, project_id, assignment_date,
       count(*) AS row_count, min(assignment_id) AS first_assignment_id
FROM assignments
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL AND assignment_date IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
