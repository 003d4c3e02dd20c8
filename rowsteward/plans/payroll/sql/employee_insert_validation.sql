WITH batch AS (
    SELECT *,
           count(emp_id) OVER (PARTITION BY emp_id) AS same_id,
           count(email) OVER (PARTITION BY email) AS same_email
    FROM (${inserted_rows})
), tests AS (
    SELECT change_no,
           first_name IS NULL OR last_name IS NULL AS name_required,
           age < 18 OR age > 65 AS age_range,
           salary <= 0 AS salary_positive,
           length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
               OR length(rtrim(department, ' ')) > 50 OR length(rtrim(email, ' ')) > 100
               OR length(rtrim(status, ' ')) > 20 AS too_long,
           emp_id IN (SELECT emp_id FROM employees) AS key_stored,
           same_id > 1 AS key_repeated,
           same_email > 1 OR email IN (SELECT email FROM employees) AS email_taken,
           dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
               AS unknown_department
    FROM batch
)
SELECT change_no, rule_name
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE change_no) INTO NAME rule_name VALUE broken)
WHERE broken
