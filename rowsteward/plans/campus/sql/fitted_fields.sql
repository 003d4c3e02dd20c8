-- Needs the relation "layouts". Every field of every line of the right shape: whether it fits, and
-- its text as it is stored.
WITH cells AS (
    SELECT line_no, table_name,
           unnest(string_split(line, chr(9))) AS cell,
           unnest(string_split(declaration, ';')) AS declared,
           generate_subscripts(string_split(declaration, ';'), 1) AS place
    FROM campus_dump
    JOIN layouts USING (table_name)
    WHERE len(string_split(line, chr(9))) = len(string_split(declaration, ';'))
), described AS (
    SELECT *,
           split_part(declared, ' ', 1) AS name,
           regexp_extract(declared, ' ([a-z]+)', 1) AS kind,
           TRY_CAST(regexp_extract(declared, '\((\d+)', 1) AS INTEGER) AS size,
           TRY_CAST(split_part(cell, ' ', 1) AS DATE) >= DATE '0001-01-01' AS is_day,
           '\d{4}-\d\d?-\d\d?' AS ymd,
           '([01]\d|2[0-3])(:[0-5]\d){2}' AS hms,
           regexp_full_match(cell, CASE
               WHEN kind LIKE '%int' THEN '-?\d+'
               WHEN kind = 'decimal' THEN '-?\d+(\.\d+)?'
               WHEN kind = 'time' THEN hms
               WHEN kind = 'interval' THEN '\d\d(:[0-5]\d){2}'
               WHEN kind = 'date' THEN ymd
               WHEN kind = 'timestamp' THEN concat(ymd, ' ', hms)
               WHEN kind = 'timestamptz' THEN concat(ymd, ' ', hms, '[+-](0\d|1[0-5])(:[0-5]\d)?')
           END) AS well_spelled
    FROM cells
)
SELECT line_no, table_name, place, name, cell,
       CASE
           WHEN cell IN ('\N', '\D') THEN NULL
           WHEN kind = 'char' THEN rtrim(cell, ' ')
           WHEN kind = 'varchar' THEN left(cell, size)
           ELSE cell
       END AS stored,
       coalesce(CASE
           WHEN cell IN ('\N', '\D') THEN place > 1
           WHEN kind = 'text' THEN true
           WHEN kind LIKE '%char' THEN length(rtrim(cell, ' ')) <= size
           WHEN kind = 'boolean' THEN lower(cell) IN ('t', 'true', 'f', 'false')
           WHEN NOT well_spelled THEN false
           WHEN kind LIKE '%int' THEN CASE kind
               WHEN 'smallint' THEN TRY_CAST(cell AS SMALLINT)
               WHEN 'int' THEN TRY_CAST(cell AS INTEGER)
               ELSE TRY_CAST(cell AS BIGINT)
           END IS NOT NULL
           WHEN kind = 'decimal' THEN CASE size
               WHEN 3 THEN TRY_CAST(cell AS DECIMAL(38, 2)) BETWEEN -9.99 AND 9.99
               WHEN 4 THEN TRY_CAST(cell AS DECIMAL(38, 1)) BETWEEN -999.9 AND 999.9
               ELSE abs(TRY_CAST(cell AS DECIMAL(38, 2))) < (10 ** (size - 2))::BIGINT
           END
           ELSE kind IN ('time', 'interval') OR is_day
       END, false) AS fits
FROM described
