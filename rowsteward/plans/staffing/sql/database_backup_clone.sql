WITH copied (table_name, id, cells) AS (
    SELECT 'departments', dept_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM departments
    UNION ALL SELECT 'employees', emp_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM employees
    UNION ALL SELECT 'projects', project_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM projects
    UNION ALL SELECT 'assignments', assignment_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM assignments
)
SELECT table_name, count(id) AS row_count,
       coalesce(sum(id), 0)::DECIMAL(38, 0) AS key_sum,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM unnest(['departments', 'employees', 'projects', 'assignments']) AS names (table_name)
LEFT JOIN copied USING (table_name)
GROUP BY ALL
