WITH located AS (
    SELECT *,
           max(row_no) FILTER (contains(age, 'AREA #')) OVER above AS header_row_no,
           count(*) FILTER (age = 'RESUMEN') OVER above > 0 AS in_summary
    FROM census_rows
    WINDOW above AS (PARTITION BY source_file ORDER BY row_no)
)
SELECT r.source_file, r.row_no, h.row_no AS header_row_no, h.age AS area, h.population AS area_name,
       as_integer(r.age) AS years_of_age, as_integer(r.population) AS people,
       CASE WHEN r.in_summary THEN 'summary'
            WHEN coalesce(r.margin_note, r.age, r.population, r.pct, r.cumulative_pct) IS NULL
                THEN 'blank'
            WHEN r.row_no = h.row_no THEN 'header'
            WHEN h.row_no IS NULL THEN 'preamble'
            WHEN r.age = 'Total' THEN 'total'
            WHEN r.age = 'Edad' THEN 'column_header'
            WHEN r.pct IS NOT NULL AND years_of_age >= 0 AND people >= 0 THEN 'detail'
            ELSE 'other' END AS role
FROM located r
LEFT JOIN census_rows h
    ON h.source_file = r.source_file AND h.row_no = if(r.in_summary, NULL, r.header_row_no)
