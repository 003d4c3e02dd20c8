-- Replays each employee's statements one at a time. A null state means that the id is absent.
WITH RECURSIVE statements AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY change_no) AS turn
    FROM (SELECT DISTINCT * FROM employee_changes)
    WHERE emp_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
), replay (id, turn, state) AS (
    SELECT emp_id, 0::BIGINT, employees FROM employees
    UNION ALL
    SELECT emp_id, 0, NULL FROM statements ANTI JOIN employees USING (emp_id) WHERE turn = 1
    UNION ALL
    SELECT id, statements.turn, CASE
        WHEN op = 'delete' THEN NULL
        WHEN (op = 'insert') <> (state IS NULL) THEN state
        ELSE {
            emp_id: id,
            first_name: if('first_name' IN set_columns, first_name, state.first_name),
            last_name: if('last_name' IN set_columns, last_name, state.last_name),
            email: if('email' IN set_columns, email, state.email),
            department: if('department' IN set_columns, department, state.department),
            dept_id: if('dept_id' IN set_columns, dept_id, state.dept_id),
            salary: if('salary' IN set_columns, salary, if(op = 'insert', 40000, state.salary)),
            hire_date: if('hire_date' IN set_columns, hire_date, state.hire_date),
            status: if('status' IN set_columns, status, if(op = 'insert', 'Active', state.status)),
            manager_id: if('manager_id' IN set_columns, manager_id, state.manager_id),
            age: if('age' IN set_columns, age, state.age)
        }
    END
    FROM replay
    JOIN statements ON emp_id = id AND statements.turn = replay.turn + 1
)
SELECT state.* FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY id) AND state IS NOT NULL
