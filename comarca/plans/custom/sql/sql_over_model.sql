SELECT province_id, level_id, province, level, count(*) AS offerings,
       count(DISTINCT department_id) AS departments,
       count(*) / sum(count(*)) OVER (PARTITION BY province_id) AS share
FROM build_schools
JOIN build_school_levels USING (school_id)
JOIN known_places USING (department_id)
GROUP BY province_id, level_id, province, level
