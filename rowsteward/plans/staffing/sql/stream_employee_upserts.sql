-- Replays each employee's statements one at a time. A null state means that the id is absent.
WITH RECURSIVE statements AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY change_no) AS turn
    FROM (SELECT DISTINCT * FROM employee_changes)
    WHERE emp_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
), replay (emp_id, turn, state) AS (
    SELECT emp_id, 0::BIGINT,
           (SELECT struct_pack(dept_id, salary, status) FROM employees WHERE emp_id = s.emp_id)
    FROM statements AS s
    WHERE turn = 1
    UNION ALL
    SELECT s.emp_id, s.turn, CASE
        WHEN op = 'delete' THEN NULL
        WHEN (op = 'insert') <> (state IS NULL) THEN state
        ELSE {
            dept_id: if('dept_id' IN set_columns, dept_id, state.dept_id),
            salary: if('salary' IN set_columns, salary, if(op = 'insert', 40000, state.salary)),
            status: if('status' IN set_columns, status, if(op = 'insert', 'Active', state.status))
        }
    END
    FROM replay
    JOIN statements AS s ON s.emp_id = replay.emp_id AND s.turn = replay.turn + 1
)
SELECT emp_id, state IS NOT NULL AS is_present, state.*, turn AS changes_seen
FROM replay
QUALIFY turn = max(turn) OVER (PARTITION BY emp_id)
