WITH marked AS (
    SELECT * REPLACE (
        or_no_data(province) AS province,
        if(form LIKE 'comuna%', 'ciudad autonoma de belmaran', or_no_data(form)) AS department
    )
    FROM (SELECT *, folded(department) AS form FROM valid_school_updates)
)
SELECT school_id, update_id, changed_at, received_at, change_kind,
       change_kind = 'upsert' AND is_set(mainstream) AS present,
       or_no_data(school_name) AS school_name,
       coalesce(p.replacement, province) AS province,
       coalesce(d.replacement, department) AS department,
       concat_ws(',', if(is_set(level_1), '1', NULL), if(is_set(level_2), '2', NULL),
                 if(is_set(level_3), '3', NULL), if(is_set(level_4), '4', NULL),
                 if(is_set(level_5), '5', NULL), if(is_set(level_6), '6', NULL),
                 if(is_set(level_7), '7', NULL)) AS levels
FROM marked
LEFT JOIN department_aliases d ON d.used_for = 'schools' AND d.spelling = department
LEFT JOIN province_aliases p ON p.used_for = 'schools' AND p.spelling = province
