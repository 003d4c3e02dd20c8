-- Replays each employee's writes one at a time. A null state means that the id is absent.
WITH RECURSIVE used AS (
    SELECT emp_id FROM employees UNION ALL SELECT emp_id FROM employee_changes
), writes AS (
    SELECT DISTINCT *, coalesce('dept_id' IN set_columns AND dept_id = 101, false) AS names_it
    FROM employee_changes
    WHERE op IN ('insert', 'update')
), statements AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY change_no) AS turn
    FROM writes
    WHERE emp_id IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        (SELECT coalesce(max(emp_id), 0) FROM used) + row_number() OVER (ORDER BY change_no) AS emp_id
    ), 1
    FROM writes
    WHERE emp_id IS NULL AND op = 'insert' AND names_it
), replay (id, turn, state) AS (
    SELECT emp_id, 0::BIGINT,
           struct_pack(first_name, last_name, dept_id, salary, status, hire_date, writes := 0::BIGINT)
    FROM employees
    UNION ALL
    SELECT emp_id, 0, NULL FROM statements ANTI JOIN employees USING (emp_id) WHERE turn = 1
    UNION ALL
    SELECT id, statements.turn, CASE
        WHEN op = 'insert' AND state IS NULL AND names_it
            OR op = 'update' AND state.dept_id = 101
                AND (names_it OR ('dept_id' IN set_columns) IS NOT TRUE)
        THEN {
            first_name: if('first_name' IN set_columns, first_name, state.first_name),
            last_name: if('last_name' IN set_columns, last_name, state.last_name),
            dept_id: 101::BIGINT,
            salary: if('salary' IN set_columns, salary, if(op = 'insert', 40000, state.salary)),
            status: if(op = 'insert', 'Active', state.status),
            hire_date: state.hire_date,
            writes: coalesce(state.writes, 0) + 1
        }
        ELSE state
    END
    FROM replay
    JOIN statements ON emp_id = id AND statements.turn = replay.turn + 1
)
SELECT id AS emp_id, state.first_name, state.last_name, state.dept_id, state.salary, state.status,
       state.hire_date, state.writes AS writes_applied
FROM replay
QUALIFY turn = max(turn) OVER (PARTITION BY id) AND state IS NOT NULL
