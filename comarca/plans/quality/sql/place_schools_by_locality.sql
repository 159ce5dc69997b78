WITH located AS (
    SELECT s.*, as_id(r.locality_code) AS locality_id
    FROM placed_schools s
    JOIN school_rows r USING (source_file, row_no)
), winners AS (
    SELECT locality_id, department_id, count(*) AS votes,
           count(*) / sum(count(*)) OVER (PARTITION BY locality_id) AS agreement
    FROM located
    WHERE department_id IS NOT NULL
    GROUP BY locality_id, department_id
    QUALIFY row_number() OVER (PARTITION BY locality_id ORDER BY count(*) DESC, department_id) = 1
)
SELECT source_file, row_no, province, department, locality_id, w.department_id, votes, agreement
FROM located l
LEFT JOIN winners w USING (locality_id)
WHERE l.department_id IS NULL
