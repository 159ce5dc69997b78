WITH running AS (
    SELECT department_id, age, population AS people,
           sum(population) OVER (PARTITION BY department_id ORDER BY age) AS younger,
           nullif(sum(population) OVER (PARTITION BY department_id), 0) AS total
    FROM build_population
)
SELECT department_id, sum(people)::BIGINT AS population,
       min(age) FILTER (2 * younger >= total) AS median_age,
       sum(age::HUGEINT * people) / total AS mean_age,
       sum(if(age BETWEEN 3 AND 18, people, 0)) / total AS school_age_share
FROM running
GROUP BY department_id, total
