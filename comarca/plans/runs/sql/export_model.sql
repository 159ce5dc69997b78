WITH records (table_name, fields) AS (
    SELECT 'provinces', [province_id::TEXT, province] FROM build_provinces
    UNION ALL
    SELECT 'departments', [department_id::TEXT, department, province_id::TEXT]
    FROM build_departments
    UNION ALL
    SELECT 'population', [department_id, age, population]::TEXT[] FROM build_population
    UNION ALL
    SELECT 'centres', [centre_id::TEXT, name, capacity::TEXT, department_id::TEXT]
    FROM build_centres
    UNION ALL
    SELECT 'centre_emails', [centre_id::TEXT, email] FROM build_centre_emails
    UNION ALL
    SELECT 'schools', [school_id::TEXT, name, department_id::TEXT] FROM build_schools
    UNION ALL
    SELECT 'school_levels', [school_id, level_id]::TEXT[] FROM build_school_levels
    UNION ALL
    SELECT 'levels', [level_id::TEXT, level] FROM education_levels
), model AS (
    SELECT unnest(['provinces', 'departments', 'population', 'centres', 'centre_emails', 'schools',
                   'school_levels', 'levels']) AS table_name
)
SELECT table_name, count(fields) AS row_count,
       coalesce(sum(len([1 FOR f IN fields IF coalesce(f, '') = ''])), 0)::BIGINT AS empty_fields,
       coalesce(sum(list_sum([length(f) FOR f IN fields])), 0)::BIGINT AS characters
FROM model
LEFT JOIN records USING (table_name)
GROUP BY ALL
