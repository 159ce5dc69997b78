SELECT province, age_group, department_id, population, schools,
       population / nullif(schools, 0) AS people_per_school,
       rank() OVER (
           PARTITION BY province, age_group
           ORDER BY people_per_school DESC NULLS FIRST, if(schools = 0, population, 0) DESC
       ) AS need_rank
FROM supply_vs_population
JOIN known_places USING (department_id)
WHERE population > 0
QUALIFY need_rank <= 3
