WITH tallies (rule_name, rows_checked, violations) AS (
    SELECT 'age_range', count(*), count(*) FILTER (age < 18 OR age > 65) FROM employees
    UNION ALL
    SELECT 'salary_positive', count(*), count(*) FILTER (salary <= 0) FROM employees
    UNION ALL
    SELECT 'email_not_null', count(*), count(*) - count(email) FROM employees
    UNION ALL
    SELECT 'email_unique', count(*), count(*) FILTER (holders > 1)
    FROM (SELECT count(email) OVER (PARTITION BY email) AS holders FROM employees)
    UNION ALL
    SELECT 'status_allowed', count(*), count(*)
           FILTER (status NOT IN ('Active', 'Inactive', 'Terminated', 'Senior', 'Promoted'))
    FROM employees
    UNION ALL
    SELECT 'department_exists', count(*), count(employees.dept_id) - count(departments.dept_id)
    FROM employees LEFT JOIN departments ON employees.dept_id = departments.dept_id
    UNION ALL
    SELECT 'dept_name_not_null', count(*), count(*) - count(dept_name) FROM departments
    UNION ALL
    SELECT 'end_after_start', count(*), count(*) FILTER (end_date <= start_date) FROM projects
)
SELECT *, violations = 0 AS can_add FROM tallies
