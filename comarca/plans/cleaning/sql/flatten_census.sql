SELECT area[8:9] AS province_code, area[10:] AS department_code,
       CASE WHEN area_name LIKE 'Comuna%' THEN 'ciudad autonoma de belmaran'
            ELSE folded(area_name) END AS department,
       age, population
FROM census_details
WHERE area[8:9] <> '02'
UNION ALL
SELECT '02', '000', 'ciudad autonoma de belmaran', age, sum(population)::BIGINT
FROM census_details
WHERE area[8:9] = '02'
GROUP BY age
