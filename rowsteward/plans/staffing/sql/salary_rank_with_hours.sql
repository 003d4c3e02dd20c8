-- DuckDB divides decimals as doubles, so the mean is rounded in whole hundredths.
WITH booked AS (
    SELECT employee_id AS emp_id,
           (sum(hours_worked) * 100)::BIGINT AS hundredths,
           count(hours_worked) AS n
    FROM assignments
    GROUP BY employee_id
)
SELECT emp_id, full_name, department,
       (sign(hundredths) * ((2 * abs(hundredths) + n) // (2 * n)) * 0.01)::DECIMAL(7, 2)
           AS avg_hours_worked,
       rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS salary_rank
FROM (${named_staff})
LEFT JOIN booked USING (emp_id)
