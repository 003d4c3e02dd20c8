SELECT project_id,
       CASE WHEN budget > 150000 THEN 'Large' WHEN budget >= 100000 THEN 'Medium' ELSE 'Small' END
           AS budget_category,
       concat('Project: ', project_name, ' - Budget: $', budget, ' - Status: ', status)
           AS project_summary
FROM projects
