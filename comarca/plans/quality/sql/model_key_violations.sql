SELECT 'repeated_school_id' AS rule, school_id AS offender_id
FROM build_schools GROUP BY school_id HAVING count(school_id) > 1
UNION
SELECT 'school_without_level', school_id
FROM build_schools ANTI JOIN build_school_levels USING (school_id) WHERE school_id IS NOT NULL
UNION
SELECT 'repeated_place', a.department_id
FROM department_keys a JOIN department_keys b USING (match_name, province_id)
WHERE a.department_id <> b.department_id
UNION
SELECT 'unknown_province', department_id
FROM build_departments ANTI JOIN build_provinces USING (province_id)
UNION
SELECT 'nameless_department', department_id FROM build_departments WHERE department IS NULL
UNION
SELECT 'no_population', department_id
FROM build_departments ANTI JOIN build_population USING (department_id)
UNION
SELECT 'repeated_email', centre_id
FROM build_centre_emails GROUP BY centre_id, email HAVING count(email) > 1
