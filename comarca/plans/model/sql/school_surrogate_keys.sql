SELECT row_number() OVER (ORDER BY name, school_id, department_id) AS school_key, *
FROM build_schools
