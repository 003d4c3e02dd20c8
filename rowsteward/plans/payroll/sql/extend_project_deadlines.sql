SELECT project_id, count(*) AS staff_count, end_date AS old_end_date, end_date + 30 AS new_end_date
FROM projects
JOIN departments USING (dept_id)
JOIN employees ON department = dept_name
WHERE projects.budget > 50000
GROUP BY ALL
HAVING staff_count > 3
