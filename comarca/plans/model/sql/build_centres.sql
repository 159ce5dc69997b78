SELECT c.centre_id, c.centre_name AS name,
       nullif(round(as_number(c.capacity)), 0)::BIGINT AS capacity,
       min(d.department_id) AS department_id
FROM clean_centres c
LEFT JOIN department_keys d
    ON d.match_name = c.department AND d.province_id = as_integer(c.province_code)
GROUP BY ALL
