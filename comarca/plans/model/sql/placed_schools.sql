SELECT s.*, min(p.department_id) AS department_id
FROM clean_schools s
LEFT JOIN known_places p ON p.province = s.province AND p.match_name = s.department
GROUP BY ALL
