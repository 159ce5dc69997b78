SELECT department_id, province, department, province_id, match_name
FROM department_keys
JOIN build_provinces USING (province_id)
