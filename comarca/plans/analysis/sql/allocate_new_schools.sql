WITH claims AS (
    SELECT department_id, province, primaries, primary_population,
           ((sum(primaries) OVER (PARTITION BY province) + 19) // 20)::BIGINT AS budget
    FROM level_coverage
    WHERE primary_population > 0
), winners AS (
    SELECT department_id
    FROM (SELECT *, unnest(range(budget)) AS received FROM claims)
    QUALIFY budget >= row_number() OVER (
        PARTITION BY province
        ORDER BY primary_population / (primaries + received + 1) DESC, department_id
    )
)
SELECT * EXCLUDE (budget),
       (SELECT count(*) FROM winners w WHERE w.department_id = c.department_id) AS new_schools
FROM claims c
