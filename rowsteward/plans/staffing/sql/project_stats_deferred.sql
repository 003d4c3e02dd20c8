SELECT project_name, budget, dept_name, sum(team_size)::BIGINT AS employee_count
FROM (${project_overview})
GROUP BY ALL
