WITH observations AS (
    SELECT department_id, coalesce(replacement, province) AS province, department, schools
    FROM department_summary s
    LEFT JOIN province_aliases ON used_for = 'charts' AND spelling = s.province
    WHERE schools > 0 AND s.province <> 'Ciudad Autónoma de Belmarán'
), boxes AS (
    SELECT province, quantile_cont(schools, 0.25) AS q1, quantile_cont(schools, 0.5) AS median,
           quantile_cont(schools, 0.75) AS q3
    FROM observations
    GROUP BY ALL
)
SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM observations
JOIN boxes USING (province)
