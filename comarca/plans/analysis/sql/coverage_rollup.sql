WITH areas AS (
    SELECT CASE grouping(province_id, department_id)
               WHEN 0 THEN 'department' WHEN 1 THEN 'province' ELSE 'country' END AS area_level,
           coalesce(department_id, province_id, 0) AS area_id,
           if(department_id IS NULL, province, department) AS area_name,
           coalesce(sum(schools), 0)::BIGINT AS schools,
           coalesce(sum(centres), 0)::BIGINT AS centres,
           coalesce(sum(population), 0)::BIGINT AS population
    FROM department_summary
    JOIN (SELECT department_id, province_id FROM build_departments) USING (department_id)
    GROUP BY ROLLUP ((province_id, province), (department_id, department))
)
SELECT *, 1000 * schools / nullif(population, 0) AS schools_per_1000,
       1000 * centres / nullif(population, 0) AS centres_per_1000
FROM areas
