WITH listed AS (
    SELECT as_id(school_code) AS school_id, *,
           concat_ws(',', if(level_1, '1', NULL), if(level_2, '2', NULL), if(level_3, '3', NULL),
                     if(level_4, '4', NULL), if(level_5, '5', NULL), if(level_6, '6', NULL),
                     if(level_7, '7', NULL)) AS levels
    FROM clean_schools
)
SELECT school_id, school_name, province, department, levels,
       count(*) OVER school AS entries,
       count(DISTINCT [school_name, province, department, levels]) OVER school > 1 AS conflicting
FROM listed
WHERE school_id IS NOT NULL
WINDOW school AS (PARTITION BY school_id)
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY source_file DESC, row_no DESC) = 1
