WITH per_age AS (
    SELECT area, age, max(population) AS largest, sum(population) AS total
    FROM census_details
    GROUP BY ALL
)
SELECT area, count(*) AS ages, sum(largest)::BIGINT AS population, sum(total)::BIGINT AS plain_sum,
       sum(total - largest)::BIGINT AS excess
FROM per_age
GROUP BY area
