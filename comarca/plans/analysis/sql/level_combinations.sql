WITH latest AS (
    SELECT as_id(school_code) AS school_id, or_no_data(sector) AS sector,
           or_no_data(setting) AS setting
    FROM school_rows
    WHERE is_set(mainstream) AND school_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY source_file DESC, row_no DESC) = 1
), offered AS (
    SELECT school_id, string_agg(level_id, ',' ORDER BY level_id) AS listed
    FROM build_school_levels
    GROUP BY ALL
)
SELECT sector, setting, coalesce(listed, '') AS levels, count(*) AS schools,
       count(*) / sum(count(*)) OVER (PARTITION BY sector, setting) AS share
FROM latest
LEFT JOIN offered USING (school_id)
GROUP BY sector, setting, levels
