SELECT departments.dept_id, project_id, dept_name, project_name, projects.budget
FROM departments
FULL JOIN projects ON departments.dept_id = projects.dept_id
