WITH observations (table_name, determinant, dependent, key_cell, value_cell) AS (
    SELECT 'school_rows', 'school_code', 'school_name', school_code, school_name FROM school_rows
    UNION ALL
    SELECT 'school_rows', 'school_code', 'department', school_code, department FROM school_rows
    UNION ALL
    SELECT 'school_rows', 'locality_code', 'locality', locality_code, locality FROM school_rows
    UNION ALL
    SELECT 'school_rows', 'locality_code', 'department', locality_code, department FROM school_rows
    UNION ALL
    SELECT 'school_rows', 'department', 'province', department, province FROM school_rows
    UNION ALL
    SELECT 'centre_rows', 'province_code', 'province', province_code, province FROM centre_rows
    UNION ALL
    SELECT 'centre_rows', 'department_code', 'department', department_code, department
    FROM centre_rows
    UNION ALL
    SELECT 'centre_rows', 'centre_name', 'address', centre_name, address FROM centre_rows
), forms AS (
    SELECT table_name, determinant, dependent, unnest(['written', 'cleaned']) AS form,
           unnest([
               key_cell,
               if(determinant LIKE '%code', as_integer(key_cell)::VARCHAR, folded(key_cell))
           ]) AS key_form,
           unnest([value_cell, folded(value_cell)]) AS value_form
    FROM observations
    WHERE NOT is_missing(key_cell) AND NOT is_missing(value_cell)
), compared AS (
    SELECT *, value_form <> mode(value_form) OVER same_key AS deviates
    FROM forms
    WHERE key_form IS NOT NULL
    WINDOW same_key AS (PARTITION BY table_name, determinant, dependent, form, key_form)
)
SELECT table_name, determinant, dependent, form,
       count(DISTINCT key_form) AS keys,
       count(DISTINCT key_form) FILTER (deviates) AS ambiguous_keys,
       count(*) AS row_count,
       count(*) FILTER (deviates) AS deviating_rows,
       deviating_rows / row_count AS deviating_share
FROM compared
GROUP BY table_name, determinant, dependent, form
