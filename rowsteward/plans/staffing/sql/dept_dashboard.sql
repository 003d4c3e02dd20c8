-- The figures come from the roster's actual combinations, and quotients from whole cents.
WITH pooled AS (
    SELECT dept_name, location,
           count(DISTINCT emp_id) AS staff, count(DISTINCT project_id) AS active_projects,
           coalesce(sum(salary), 0) AS pay, greatest(count(salary), 1) AS paid,
           coalesce(sum(budget), 0) AS funds
    FROM (${department_roster_export})
    JOIN (SELECT dept_id, location FROM departments) USING (dept_id)
    GROUP BY ALL
)
SELECT dept_name, location, staff AS employee_count,
       (sign(pay) * ((abs(pay * 200)::BIGINT + paid) // (2 * paid)) * 0.01)::DECIMAL(12, 2)
           AS avg_salary,
       active_projects, funds AS total_project_budget,
       coalesce(
           sign(funds) * ((abs(funds * 200)::BIGINT + staff) // nullif(2 * staff, 0)) * 0.01, 0
       )::DECIMAL(38, 2) AS budget_per_employee
FROM pooled
