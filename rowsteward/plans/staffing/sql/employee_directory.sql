-- DuckDB maps case one letter at a time, so the sharp s is spelled out first.
SELECT emp_id,
       first_name || ' ' || last_name AS full_name,
       department,
       salary,
       upper(replace(full_name, 'ß', 'ss')) AS full_name_upper,
       length(last_name)::INTEGER AS last_name_length,
       left(email, 3) AS email_prefix,
       coalesce(email, 'No email provided') AS contact_email
FROM employees
