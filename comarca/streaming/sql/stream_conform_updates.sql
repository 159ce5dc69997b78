SELECT update_id, school_id, changed_at, change_kind,
       min(department_id) FILTER (change_kind = 'upsert') AS department_id
FROM clean_school_updates u
LEFT JOIN known_places p ON p.province = u.province AND p.match_name = u.department
GROUP BY ALL
