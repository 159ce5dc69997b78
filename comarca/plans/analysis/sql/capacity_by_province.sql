WITH people AS (
    SELECT province_id, sum(population) AS population
    FROM build_population
    JOIN build_departments USING (department_id)
    GROUP BY ALL
)
SELECT province_id, province, count(centre_id) AS centres,
       count(*) FILTER (capacity > 0) AS with_capacity,
       sum(greatest(capacity, 0))::BIGINT AS total_capacity,
       median(capacity) FILTER (capacity > 0) AS median_capacity,
       1000 * total_capacity / nullif(population, 0) AS capacity_per_1000
FROM build_provinces
LEFT JOIN people USING (province_id)
LEFT JOIN build_departments USING (province_id)
LEFT JOIN build_centres USING (department_id)
GROUP BY province_id, province, population
