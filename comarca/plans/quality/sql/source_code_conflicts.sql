WITH areas AS (
    SELECT as_integer(code) AS area_number, min(department_id) AS id_by_code
    FROM (SELECT province_code || department_code AS code, department_id FROM department_keys)
    GROUP BY ALL
)
SELECT centre_id, department_id AS id_by_name, id_by_code,
       if(department_id IS NULL, 'code_only', 'conflict') AS status
FROM clean_centres
JOIN build_centres USING (centre_id)
JOIN areas ON area_number = as_integer(department_code)
WHERE department_id IS DISTINCT FROM id_by_code
