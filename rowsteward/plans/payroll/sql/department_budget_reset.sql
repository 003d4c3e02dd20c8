-- DuckDB divides decimals as doubles, so the budget is rounded from whole thousandths.
WITH pay AS (
    SELECT department AS dept_name,
           (sum(salary) * 1200)::BIGINT AS amount, count(salary) * 1000 AS divisor
    FROM employees
    GROUP BY ALL
)
SELECT dept_id, dept_name, budget AS old_budget,
       sign(amount) * ((2 * abs(amount) + divisor) // (2 * divisor)) AS new_budget
FROM departments
LEFT JOIN pay USING (dept_name)
