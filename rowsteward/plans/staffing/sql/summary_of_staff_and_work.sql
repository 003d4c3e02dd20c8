-- Needs the relations "staff" and "work", and forms their actual combinations per department.
SELECT dept_id, dept_name,
       count(DISTINCT staff) FILTER (staff.dept_id NOTNULL) AS total_employees,
       coalesce(sum(salary), 0) AS total_salaries,
       count(DISTINCT project_id) AS total_projects,
       coalesce(sum(work.budget), 0) AS total_project_budget
FROM departments
LEFT JOIN staff USING (dept_id)
LEFT JOIN work USING (dept_id)
GROUP BY ALL
