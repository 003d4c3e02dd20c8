-- DuckDB divides decimals as doubles, so the quotient is rounded in whole cents.
WITH bookings AS (
    SELECT projects.dept_id, hours_worked, employees.dept_id = projects.dept_id AS by_own_staff
    FROM assignments
    JOIN projects USING (project_id)
    LEFT JOIN employees ON emp_id = employee_id
), totals AS (
    SELECT dept_id,
           (SELECT count(*) FROM employees WHERE dept_id = d.dept_id) AS staff,
           (SELECT sum(salary) FROM employees WHERE dept_id = d.dept_id) AS payroll,
           (SELECT count(*) FROM projects WHERE dept_id = d.dept_id) AS project_count,
           (SELECT sum(projects.budget) FROM projects WHERE dept_id = d.dept_id) AS funds,
           (SELECT sum(hours_worked) FROM bookings WHERE dept_id = d.dept_id) AS all_hours,
           (SELECT sum(hours_worked) FROM bookings WHERE dept_id = d.dept_id AND by_own_staff)
               AS own_hours
    FROM departments AS d
)
SELECT dept_id,
       staff AS employee_count,
       coalesce(payroll, 0)::DECIMAL(24, 2) AS total_salaries,
       project_count,
       coalesce(funds, 0)::DECIMAL(26, 2) AS total_project_budget,
       coalesce(all_hours, 0)::DECIMAL(20, 1) AS total_hours,
       coalesce(own_hours, 0)::DECIMAL(20, 1) AS own_staff_hours,
       coalesce(
           sign(funds) * ((abs(funds * 200)::BIGINT + staff) // nullif(2 * staff, 0)) * 0.01, 0
       )::DECIMAL(26, 2) AS budget_per_employee
FROM totals
