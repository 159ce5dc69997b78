SELECT source_file, row_no,
       or_no_data(province) AS province,
       or_no_data(school_code) AS school_code,
       or_no_data(school_name) AS school_name,
       CASE WHEN spelling LIKE 'comuna%' THEN 'ciudad autonoma de belmaran'
            ELSE or_no_data(spelling) END AS department,
       is_set(level_1) AS level_1, is_set(level_2) AS level_2, is_set(level_3) AS level_3,
       is_set(level_4) AS level_4, is_set(level_5) AS level_5, is_set(level_6) AS level_6,
       is_set(level_7) AS level_7
FROM (SELECT *, folded(department) AS spelling FROM school_rows)
WHERE is_set(mainstream)
