SELECT project_id, project_name, budget, dept_name,
       TIMESTAMP '2026-02-28 00:00:00' AS created_date,
       CASE
           WHEN budget > 150000 THEN 'Critical Review Required'
           WHEN budget > 100000 THEN 'Management Approval Needed'
           ELSE 'Standard Process'
       END AS approval_status,
       row_number() OVER (ORDER BY budget DESC, project_id) AS sort_no
FROM (${department_project_coverage})
WHERE budget > 75000 AND dept_id IS NOT NULL
