WITH bands AS (
    SELECT province_code, least(age // 5 * 5, 100) AS age_from,
           sum(population)::BIGINT AS population
    FROM flatten_census
    GROUP BY ALL
)
SELECT *, population / nullif(sum(population) OVER everyone, 0) AS share,
       sum(population) OVER younger / nullif(sum(population) OVER everyone, 0) AS cumulative_share
FROM bands
WINDOW everyone AS (PARTITION BY province_code),
       younger AS (PARTITION BY province_code ORDER BY age_from)
