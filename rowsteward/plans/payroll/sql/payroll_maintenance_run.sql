WITH regraded AS (
    SELECT emp_id, hire_date,
           round(salary * 1.10, 2) AS pay,
           if(pay > 60000 AND hire_date < DATE '2020-01-01', 'Senior', status) AS standing,
           CASE
               WHEN standing = 'Inactive' THEN NULL
               WHEN pay > 80000 THEN 'Management'
               WHEN pay >= 50000 THEN 'Senior'
               ELSE 'Junior'
           END AS band
    FROM employees
), wealthy AS (
    -- A budget in whole units is above 100000 if it was at least 100000.5 before rounding.
    SELECT band
    FROM regraded
    WHERE band IN (SELECT dept_name FROM departments SEMI JOIN projects USING (dept_id))
    GROUP BY band
    HAVING sum(pay) * 1.2 >= count(pay) * 100000.5
)
SELECT emp_id,
       coalesce(band, 'Unassigned') AS department,
       round(pay * if(band IN (FROM wealthy), 1.10, 1.05), 2)::DECIMAL(12, 2) AS salary,
       standing AS status,
       standing IS NOT DISTINCT FROM 'Inactive' AS archived
FROM regraded
WHERE (
    standing = 'Terminated'
    OR (pay < 40000 AND hire_date > DATE '2023-01-01' AND band IS NULL)
    OR pay IS NULL
    OR hire_date < DATE '2020-01-01'
) IS NOT TRUE
