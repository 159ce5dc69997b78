SELECT department_id, age_group AS service, province, department, population AS people
FROM supply_vs_population
JOIN known_places USING (department_id)
WHERE schools = 0 AND population > 0
UNION ALL
SELECT department_id, 'Centros', province, department, population
FROM department_summary
WHERE centres = 0 AND population > 0
