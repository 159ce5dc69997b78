WITH areas AS (
    SELECT province_code, department_code, max(department_id) AS department_id
    FROM department_keys
    GROUP BY ALL
)
SELECT department_id, age, sum(population)::BIGINT AS population
FROM flatten_census
JOIN areas USING (province_code, department_code)
GROUP BY ALL
