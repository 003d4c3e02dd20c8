WITH hires AS (FROM (${inserted_rows}) WHERE emp_id IS NULL)
SELECT change_no, first_name, last_name, department, salary, hire_date
FROM hires AS hire
ANTI JOIN employees USING (first_name, last_name)
WHERE NOT EXISTS (
    FROM hires
    WHERE first_name = hire.first_name AND last_name = hire.last_name AND change_no < hire.change_no
)
