SELECT centre_id,
       max(repaired) FILTER (field_name = 'province_code') AS province_code,
       max(repaired) FILTER (field_name = 'department_code') AS department_code,
       max(repaired) FILTER (field_name = 'province') AS province,
       max(folded(repaired)) FILTER (field_name = 'department') AS department,
       max(repaired) FILTER (field_name = 'centre_name') AS centre_name,
       max(repaired) FILTER (field_name = 'email_text') AS email_text,
       max(repaired) FILTER (field_name = 'capacity') AS capacity
FROM centre_cells
GROUP BY centre_id
