-- Every version is built afresh here, and then compared with the one before it.
WITH versions AS (
    SELECT range AS version FROM range(5)
), centres AS (
    SELECT version, centre_id,
           max(as_integer(cell)) FILTER (field_name = 'province_code') AS province_id,
           max(cell) FILTER (field_name = 'province') AS province,
           max(folded(cell)) FILTER (field_name = 'department') AS department,
           max(cell) FILTER (field_name = 'centre_name') AS name,
           max(emails_in(cell)) FILTER (field_name = 'email_text') AS emails,
           max(as_number(cell)) FILTER (field_name = 'capacity') AS capacity
    FROM (
        SELECT *, CASE WHEN version >= 1 THEN repaired
                       WHEN old_value NOT IN ('', '0', '-') THEN old_value ELSE 's/d' END AS cell
        FROM centre_cells, versions
    )
    GROUP BY version, centre_id
), provinces AS (
    SELECT version, province_id, province
    FROM centres
    WHERE province_id IS NOT NULL AND province <> 's/d'
    GROUP BY version, province_id, province
    QUALIFY row_number() OVER (
        PARTITION BY version, province_id ORDER BY count(*) DESC, province
    ) = 1
), departments AS (
    SELECT * FROM department_keys, versions WHERE version >= 4 OR extra_id IS NULL
), placed_centres AS (
    SELECT c.version, centre_id, name, nullif(round(capacity), 0)::BIGINT AS seats,
           min(department_id) AS department_id
    FROM centres c
    LEFT JOIN department_aliases a ON a.used_for = 'centres' AND a.spelling = c.department
    LEFT JOIN departments d ON d.version = c.version AND d.province_id = c.province_id
        AND d.match_name = coalesce(if(c.version >= 2, a.replacement, NULL), c.department)
    GROUP BY ALL
), entries AS (
    SELECT v.version, source_file, row_no, as_id(school_code) AS school_id, school_name,
           min(department_id) AS department_id
    FROM schools_before_aliases s
    CROSS JOIN versions v
    LEFT JOIN department_aliases a ON a.used_for = 'schools' AND a.spelling = s.department
    LEFT JOIN province_aliases b ON b.used_for = 'schools' AND b.spelling = s.province
    LEFT JOIN (SELECT * FROM departments JOIN provinces USING (version, province_id)) d
        ON d.version = v.version
        AND d.match_name = coalesce(if(v.version >= 2, a.replacement, NULL), s.department)
        AND d.province = coalesce(if(v.version >= 3, b.replacement, NULL), s.province)
    GROUP BY ALL
), records (version, table_name, fields, is_unplaced) AS (
    SELECT version, 'provinces', [province_id::TEXT, province], false FROM provinces
    UNION ALL
    SELECT version, 'departments', [department_id::TEXT, department, province_id::TEXT], false
    FROM departments
    UNION ALL
    SELECT version, 'population', [department_id, age, population]::TEXT[], false
    FROM build_population, versions
    UNION ALL
    SELECT version, 'centres', [centre_id::TEXT, name, seats::TEXT, department_id::TEXT],
           department_id IS NULL
    FROM placed_centres
    UNION ALL
    SELECT version, 'centre_emails', [centre_id::TEXT, unnest(if(emails = [], [NULL], emails))],
           false
    FROM centres
    UNION ALL
    SELECT DISTINCT version, 'schools', [school_id::TEXT, school_name, department_id::TEXT],
           department_id IS NULL
    FROM entries
    UNION ALL
    SELECT version, 'school_levels', [school_id, level_id]::TEXT[], false
    FROM build_school_levels, versions
    UNION ALL
    SELECT version, 'levels', [level_id::TEXT, level], false FROM education_levels, versions
), compared AS (
    SELECT version + later AS version, table_name, fields, is_unplaced,
           count(*) FILTER (later = 0) AS now, count(*) FILTER (later = 1) AS earlier
    FROM records, (VALUES (0), (1)) AS steps (later)
    GROUP BY ALL
), grid AS (
    SELECT version, table_name FROM export_model, versions
)
SELECT version, table_name, coalesce(sum(now), 0)::BIGINT AS row_count,
       sum(greatest(now - earlier, 0))::BIGINT AS added,
       sum(greatest(earlier - now, 0))::BIGINT AS removed,
       sum(if(is_unplaced, now, 0))::BIGINT AS unplaced
FROM grid
LEFT JOIN compared USING (version, table_name)
GROUP BY ALL
