WITH suggested AS (
    SELECT register, province_id, spelling, min(department_id) AS department_id
    FROM suggest_department_aliases
    GROUP BY ALL
    HAVING count(*) = 1
), proposed AS (
    SELECT 'centres' AS register, n.source_file, n.row_no, [
        (SELECT min(department_id) FROM department_keys d
         WHERE d.match_name = a.final_name AND d.province_id = as_integer(c.province_code)),
        id_by_code,
        s.department_id,
        if(other_province, NULL, l.department_id)
    ] AS offers
    FROM place_centres_by_location l
    JOIN clean_centres c USING (centre_id)
    JOIN numbered_centre_rows n USING (centre_id)
    LEFT JOIN source_code_conflicts USING (centre_id)
    LEFT JOIN resolve_alias_chains a ON a.used_for = 'centres' AND a.spelling = c.department
    LEFT JOIN suggested s ON s.register = 'centres' AND s.spelling = c.department
        AND s.province_id = as_integer(c.province_code)
    UNION ALL
    SELECT 'schools', r.source_file, r.row_no, [
        (SELECT min(department_id) FROM known_places p
         WHERE p.match_name = a.final_name AND p.province = r.province),
        NULL,
        s.department_id,
        NULL
    ]
    FROM placed_schools r
    LEFT JOIN resolve_alias_chains a ON a.used_for = 'schools' AND a.spelling = r.department
    LEFT JOIN (SELECT province, min(province_id) AS id FROM build_provinces GROUP BY ALL) own
        ON own.province = r.province
    LEFT JOIN suggested s ON s.register = 'schools' AND s.spelling = r.department
        AND s.province_id = own.id
    WHERE r.department_id IS NULL
)
SELECT register, source_file, row_no,
       coalesce(offers[1], offers[2], offers[3], offers[4]) AS department_id,
       CASE department_id WHEN offers[1] THEN 'alias' WHEN offers[2] THEN 'code'
            WHEN offers[3] THEN 'spelling' WHEN offers[4] THEN 'location' END AS method,
       list_unique(offers) > 1 AS disputed
FROM proposed
