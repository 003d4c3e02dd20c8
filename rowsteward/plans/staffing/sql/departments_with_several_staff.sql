SELECT department, count(*) AS employee_count FROM employees GROUP BY ALL HAVING employee_count > 1
