SELECT 'centres' AS source, 'modelled' AS outcome, count(department_id) AS row_count
FROM build_centres
UNION ALL
SELECT 'centres', 'unmatched', count(*) FROM build_centres WHERE department_id IS NULL
UNION ALL
SELECT 'schools', 'not_mainstream', count(*) - (SELECT count(*) FROM clean_schools) FROM school_rows
UNION ALL
SELECT 'schools', 'repeat', count(*) - (SELECT count(*) FROM build_schools) FROM clean_schools
UNION ALL
SELECT 'schools', 'modelled', count(department_id) FROM build_schools
UNION ALL
SELECT 'schools', 'unmatched', count(*) FROM build_schools WHERE department_id IS NULL
UNION ALL
SELECT 'census', 'not_detail', count(*) FROM census_row_roles WHERE role <> 'detail'
UNION ALL
SELECT 'census', 'merged', count(*) - (SELECT count(*) FROM build_population) FROM census_details
UNION ALL
SELECT 'census', 'modelled', count(*) FROM build_population
