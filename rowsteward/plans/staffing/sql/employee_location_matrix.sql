WITH grid AS (
    SELECT emp_id, emp_name, location AS home,
           unnest((SELECT list(DISTINCT location) FROM departments WHERE location NOTNULL)) AS site
    FROM (${named_staff})
    LEFT JOIN departments USING (dept_id)
)
SELECT emp_id, site AS location, emp_name, coalesce(home = site, false) AS is_current FROM grid
