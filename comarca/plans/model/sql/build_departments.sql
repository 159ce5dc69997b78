SELECT department_id, department, province_id
FROM department_keys
