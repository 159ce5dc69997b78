WITH bands (scenario, service, youngest, oldest) AS (
    VALUES ('standard', 'Jardines', 3, 5), ('standard', 'Primarias', 6, 12),
           ('standard', 'Secundarios', 13, 18),
           ('early', 'Jardines', 0, 5), ('early', 'Primarias', 6, 11),
           ('early', 'Secundarios', 12, 17),
           ('wide', 'Jardines', 3, 6), ('wide', 'Primarias', 6, 13), ('wide', 'Secundarios', 12, 19)
), limits (scenario, seats) AS (
    VALUES ('standard', 100), ('early', 50), ('wide', 300)
), needs AS (
    SELECT scenario, department_id, service, schools AS supply,
           sum(if(age BETWEEN youngest AND oldest, p.population, 0))::BIGINT AS people
    FROM supply_vs_population
    JOIN bands ON service = age_group
    JOIN build_population p USING (department_id)
    GROUP BY ALL
    UNION ALL
    SELECT scenario, department_id, 'Centros',
           (SELECT count(*) FROM build_centres c
            WHERE c.department_id = d.department_id AND capacity > seats),
           population
    FROM department_summary d
    CROSS JOIN limits
), ranked AS (
    SELECT scenario, department_id, service, province, supply, people,
           if(people > 0, rank() OVER (
               PARTITION BY scenario, province, service, people > 0
               ORDER BY people / nullif(supply, 0) DESC NULLS FIRST, if(supply = 0, people, 0) DESC
           ), NULL) AS need_rank
    FROM needs
    JOIN level_coverage USING (department_id)
)
SELECT r.*, r.need_rank - usual.need_rank AS rank_change
FROM ranked r
JOIN ranked usual USING (department_id, service)
WHERE usual.scenario = 'standard'
