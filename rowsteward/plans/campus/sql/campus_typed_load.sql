SELECT line_no, table_name, verdict, bad_column, record_key FROM (${judged_lines})
