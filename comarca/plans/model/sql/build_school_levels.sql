WITH flags AS (
    SELECT as_id(school_code) AS school_id, unnest(range(1, 8)) AS level_id,
           unnest([level_1, level_2, level_3, level_4, level_5, level_6, level_7]) AS flag
    FROM school_rows
    WHERE is_set(mainstream)
)
SELECT DISTINCT school_id, level_id, level
FROM flags
JOIN education_levels USING (level_id)
WHERE school_id IS NOT NULL AND is_set(flag)
