WITH RECURSIVE above AS (
    SELECT emp_id AS report, manager_id AS boss FROM employees
    UNION
    SELECT report, manager_id FROM above JOIN employees ON emp_id = boss
)
SELECT boss AS emp_id,
       count(*) FILTER (manager_id = boss) AS direct_reports,
       count(*) AS total_reports,
       coalesce(sum(salary), 0)::DECIMAL(24, 2) AS total_salary
FROM above
JOIN employees ON employees.emp_id = report
WHERE boss <> report AND boss IN (SELECT emp_id FROM employees)
GROUP BY boss
