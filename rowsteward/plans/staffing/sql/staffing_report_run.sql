SELECT 'employee_directory' AS report, count(*) AS row_count FROM (${employee_directory})
UNION ALL SELECT 'salary_and_tenure', count(*) FROM (${salary_and_tenure})
UNION ALL SELECT 'salary_rank_with_hours', count(*) FROM (${salary_rank_with_hours})
UNION ALL SELECT 'project_budget_summary', count(*) FROM (${project_budget_summary})
UNION ALL SELECT 'department_pay_profile', count(*) FROM (${department_pay_profile})
UNION ALL SELECT 'payroll_totals', count(*) FROM (${payroll_totals})
UNION ALL SELECT 'project_hours_totals', count(*) FROM (${project_hours_totals})
UNION ALL SELECT 'busy_projects', count(*) FROM (${busy_projects})
UNION ALL SELECT 'employees_never_assigned', count(*) FROM (${employees_never_assigned})
