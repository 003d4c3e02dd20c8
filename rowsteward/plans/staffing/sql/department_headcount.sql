SELECT dept_id, dept_name, count(emp_id) AS employee_count,
       row_number() OVER (ORDER BY count(emp_id) DESC, dept_id) AS sort_no
FROM departments
LEFT JOIN employees USING (dept_id)
GROUP BY dept_id, dept_name
