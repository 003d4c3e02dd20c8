SELECT project_name, projects.budget, dept_name, location,
       sum((SELECT count(*) FROM employees WHERE dept_id = owner.dept_id))::BIGINT AS team_size
FROM projects
LEFT JOIN departments AS owner ON owner.dept_id = projects.dept_id
GROUP BY ALL
