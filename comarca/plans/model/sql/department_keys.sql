WITH listed AS (
    SELECT DISTINCT NULL::BIGINT AS extra_id, province_code, department_code,
           department AS match_name
    FROM flatten_census
    UNION ALL
    SELECT extra_id, province_code, NULL, department FROM extra_departments
)
SELECT row_number() OVER (
           ORDER BY extra_id NULLS FIRST, match_name NULLS LAST, province_code, department_code
       ) AS department_id,
       titled(match_name) AS department, as_integer(province_code) AS province_id, *
FROM listed
