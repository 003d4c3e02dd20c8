WITH staff AS (${named_staff}),
     there AS (SELECT * FROM departments WHERE location = 'Building A')
SELECT 'all_staff' AS list_name, emp_id, emp_name, dept_name, salary
FROM staff LEFT JOIN there USING (dept_id)
UNION ALL
SELECT 'building_only', emp_id, emp_name, dept_name, salary
FROM staff JOIN there USING (dept_id)
