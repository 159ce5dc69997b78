SELECT DISTINCT as_id(school_code) AS school_id, school_name AS name, department_id
FROM placed_schools
