-- Replays each employee's statements one at a time. A null state means that the id is absent.
WITH RECURSIVE statements AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY change_no) AS turn
    FROM (SELECT DISTINCT * FROM employee_changes)
    WHERE emp_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
), replay (id, turn, state) AS (
    SELECT emp_id, 0::BIGINT, struct_pack(dept_id, manager_id, salary, status) FROM employees
    UNION ALL
    SELECT emp_id, 0, NULL FROM statements ANTI JOIN employees USING (emp_id) WHERE turn = 1
    UNION ALL
    SELECT id, statements.turn, CASE
        WHEN op = 'delete' THEN NULL
        WHEN (op = 'insert') <> (state IS NULL) THEN state
        ELSE {
            dept_id: if('dept_id' IN set_columns, dept_id, state.dept_id),
            manager_id: if('manager_id' IN set_columns, manager_id, state.manager_id),
            salary: if('salary' IN set_columns, salary, if(op = 'insert', 40000, state.salary)),
            status: if('status' IN set_columns, status, if(op = 'insert', 'Active', state.status))
        }
    END
    FROM replay
    JOIN statements ON emp_id = id AND statements.turn = replay.turn + 1
), turns AS (
    SELECT id, replay.turn, state, change_no, changed_at, op
    FROM replay
    LEFT JOIN statements ON emp_id = id AND statements.turn = replay.turn
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY replay.turn)
)
SELECT id AS emp_id, count(state) OVER own AS version_no, state.*,
       change_no AS from_change_no, changed_at AS valid_from,
       lead(change_no) OVER own AS to_change_no, lead(changed_at) OVER own AS valid_to,
       lead(op) OVER own AS ended_by
FROM turns
WINDOW own AS (PARTITION BY id ORDER BY turn)
QUALIFY state IS NOT NULL
