WITH spans AS (
    SELECT *,
           least(hire_date, DATE '2026-02-28') AS earlier,
           greatest(hire_date, DATE '2026-02-28') AS later,
           year(later) - year(earlier)
               - (strftime(later, '%m%d') < strftime(earlier, '%m%d'))::INTEGER AS years,
           (salary * 100)::BIGINT AS cents
    FROM employees
)
SELECT emp_id,
       (salary * 12)::DECIMAL(14, 2) AS annual_salary,
       (sign(cents) * ((abs(cents) + 6) // 12) * 0.01)::DECIMAL(10, 2) AS monthly_salary,
       (salary * 0.10)::DECIMAL(12, 4) AS raise_amount,
       (CASE WHEN hire_date = earlier THEN years WHEN hire_date = later THEN -years END)::INTEGER
           AS years_with_company
FROM spans
