WITH judged AS MATERIALIZED (${judged_lines}), loaded AS (
    FROM judged WHERE verdict = 'loaded'
), layouts AS (
    SELECT table_name, declaration
        .replace('phone char(15)', 'phone varchar(20)')
        .replace('course_code char(8)', 'course_code varchar(10)')
        .replace('classroom varchar(20)', 'classroom varchar(30)')
        .replace('grade char(2)', 'grade varchar(5)')
        .replace('duration interval', 'duration text')
        .replace('last_updated timestamptz', 'last_updated text')
        .replace('years_experience int', if(
            EXISTS (
                FROM loaded
                WHERE table_name = 'professors' AND f[9] NOTNULL AND TRY_CAST(f[9] AS SMALLINT) ISNULL
            ),
            'years_experience int',
            'years_experience smallint'
        )) AS declaration
    FROM (${dump_layouts})
), retried AS (
    SELECT line_no, table_name,
           arg_min(name, place) FILTER (NOT fits AND cell <> '\D') AS bad_column,
           if(bad_column IS NULL, max(stored) FILTER (place = 1), NULL)::BIGINT AS given_key
    FROM (${fitted_fields})
    WHERE line_no IN (SELECT line_no FROM judged WHERE verdict = 'bad_value')
    GROUP BY line_no, table_name
), decided AS (
    SELECT *, CASE
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        WHEN given_key IS NULL THEN 'recovered'
        WHEN line_no > min(line_no) OVER (PARTITION BY table_name, given_key) THEN 'duplicate_key'
        WHEN given_key IN (SELECT record_key FROM loaded WHERE table_name = retried.table_name)
            THEN 'duplicate_key'
        ELSE 'recovered'
    END AS verdict
    FROM retried
), highest AS (
    SELECT table_name, max(record_key) AS last_key
    FROM (SELECT table_name, record_key FROM loaded UNION SELECT table_name, given_key FROM retried)
    GROUP BY table_name
)
SELECT line_no, table_name, verdict, bad_column,
       if(bad_column IS NULL, coalesce(given_key, coalesce(last_key, 0) + row_number() OVER (
           PARTITION BY table_name, verdict, given_key ORDER BY line_no
       )), NULL) AS record_key
FROM decided
LEFT JOIN highest USING (table_name)
