WITH RECURSIVE chains AS (
    SELECT emp_id, if(manager_id IS NULL, 'rooted', 'broken') AS state, emp_id AS top_emp_id,
           0 AS depth
    FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT emp_id FROM employees)
    UNION ALL
    SELECT employees.emp_id, state, top_emp_id, depth + 1
    FROM chains
    JOIN employees ON manager_id = chains.emp_id
)
SELECT emp_id, coalesce(state, 'cyclic') AS chain_state, top_emp_id, depth
FROM employees
LEFT JOIN chains USING (emp_id)
