WITH staff AS (${named_staff})
SELECT staff.emp_id, staff.emp_name, boss.emp_id AS manager_emp_id, boss.emp_name AS manager_name
FROM staff
LEFT JOIN staff AS boss ON boss.emp_id = staff.manager_id
