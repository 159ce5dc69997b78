WITH inhabited AS (
    SELECT * FROM department_summary WHERE population > 0
), gaps AS (
    SELECT province,
           sum(abs(a.schools * b.population - b.schools * a.population)) / 2 AS school_gaps,
           sum(abs(a.centres * b.population - b.centres * a.population)) / 2 AS centre_gaps
    FROM inhabited a
    JOIN inhabited b USING (province)
    GROUP BY ALL
)
SELECT province, count(*) AS departments,
       school_gaps / nullif(sum(schools) * sum(population), 0) AS school_gini,
       centre_gaps / nullif(sum(centres) * sum(population), 0) AS centre_gini
FROM inhabited
JOIN gaps USING (province)
GROUP BY province, school_gaps, centre_gaps
