WITH contents AS (
    SELECT centre_id, list(or_no_data(old_value) ORDER BY field_name) AS cells
    FROM centre_cells
    GROUP BY centre_id
)
SELECT centre_id, min(centre_id) OVER alike AS original_id, count(*) OVER alike AS records
FROM contents
WINDOW alike AS (PARTITION BY cells)
QUALIFY centre_id > original_id
