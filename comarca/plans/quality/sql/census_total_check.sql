SELECT source_file, header_row_no AS row_no, area,
       count(*) FILTER (role = 'detail') AS details,
       sum(if(role = 'detail', people, 0))::BIGINT AS detail_sum,
       first(people ORDER BY r.row_no) FILTER (role = 'total') AS stated_total,
       CASE WHEN stated_total IS NULL THEN 'no_total'
            WHEN stated_total = detail_sum THEN 'ok'
            ELSE 'mismatch' END AS status
FROM labelled_census_rows r
WHERE header_row_no IS NOT NULL
GROUP BY source_file, header_row_no, area
