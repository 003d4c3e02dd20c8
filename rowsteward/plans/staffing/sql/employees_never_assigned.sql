SELECT emp_id, full_name FROM (${named_staff})
EXCEPT
SELECT emp_id, full_name FROM (${employees_with_assignments})
