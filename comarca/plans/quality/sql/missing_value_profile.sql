-- The outer joins give an empty table one row of nulls, so that its columns are listed too.
WITH cells AS (
    SELECT 'school_rows' AS table_name, row_no, column_name, cell
    FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN school_rows r ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, row_no))))
    UNION ALL
    SELECT 'centre_rows', row_no, column_name, cell
    FROM (SELECT r.* FROM (VALUES (1)) LEFT JOIN centre_rows r ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, row_no))))
)
SELECT table_name, column_name,
       count(row_no) FILTER (cell IS NULL) AS "nulls",
       count(*) FILTER (cell IN ('', ' ')) AS blanks,
       count(*) FILTER (cell IN ('0', '-', 's/d')) AS tokens,
       count(*) FILTER (NOT is_missing(cell)) AS present,
       count(DISTINCT cell) FILTER (NOT is_missing(cell)) AS distinct_present,
       1 - present / nullif(count(row_no), 0) AS missing_share
FROM cells
GROUP BY table_name, column_name
