WITH coordinates AS (
    SELECT centre_id,
           max(as_number(repaired)) FILTER (field_name = 'latitude') AS lat,
           max(as_number(repaired)) FILTER (field_name = 'longitude') AS lon
    FROM centre_cells
    GROUP BY centre_id
), located AS (
    SELECT centre_id, department_id, radians(lat) AS phi, radians(lon) AS lam
    FROM coordinates
    JOIN build_centres USING (centre_id)
    WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
), nearest AS (
    SELECT a.centre_id, b.department_id,
           2 * 6371 * asin(sqrt(least(1,
               sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2
           ))) AS km,
           row_number() OVER (PARTITION BY a.centre_id ORDER BY km, b.centre_id) AS place
    FROM located a
    JOIN located b ON a.department_id IS NULL AND b.department_id IS NOT NULL
    QUALIFY place <= 5
), winners AS (
    SELECT centre_id, department_id, sum(count(*)) OVER (PARTITION BY centre_id) AS neighbours,
           count(*) AS votes, min(km) AS distance_km
    FROM nearest
    GROUP BY centre_id, department_id
    QUALIFY row_number() OVER (PARTITION BY centre_id ORDER BY votes DESC, min(place)) = 1
)
SELECT centre_id, w.department_id, coalesce(neighbours, 0)::BIGINT AS neighbours,
       coalesce(votes, 0) AS votes, distance_km,
       coalesce(d.province_id <> as_integer(c.province_code), false) AS other_province
FROM build_centres b
JOIN clean_centres c USING (centre_id)
LEFT JOIN winners w USING (centre_id)
LEFT JOIN build_departments d ON d.department_id = w.department_id
WHERE b.department_id IS NULL
