SELECT DISTINCT emp_id, full_name
FROM (${named_staff})
JOIN assignments ON employee_id = emp_id
