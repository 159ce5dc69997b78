-- One row per cell of the centre register: raw, and after marking and patching.
WITH cells AS (
    SELECT centre_id, field_name, old_value,
           CASE WHEN coalesce(old_value, '') IN ('', '0', '-') THEN 's/d'
                ELSE old_value END AS marked
    FROM numbered_centre_rows
    UNPIVOT INCLUDE NULLS (
        old_value FOR field_name IN (COLUMNS(* EXCLUDE (centre_id, source_file, row_no)))
    )
), winners AS (
    SELECT * FROM centre_patches
    QUALIFY patch_id = max(patch_id) OVER (PARTITION BY centre_name, field_name)
)
SELECT c.centre_id, c.field_name, w.patch_id, c.old_value, w.new_value,
       coalesce(w.new_value, c.marked) AS repaired
FROM cells c
JOIN cells n ON n.centre_id = c.centre_id AND n.field_name = 'centre_name'
LEFT JOIN winners w ON w.centre_name = n.marked AND w.field_name = c.field_name
