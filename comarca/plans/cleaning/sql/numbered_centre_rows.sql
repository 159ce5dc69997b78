SELECT row_number() OVER (ORDER BY source_file, row_no) - 1 AS centre_id, *
FROM centre_rows
