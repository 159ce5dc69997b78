WITH moments AS (
    SELECT *, if(present, [school_name, province, department, levels], NULL) AS state
    FROM school_timeline
    QUALIFY row_number() OVER (PARTITION BY school_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT
        FROM lag(state) OVER (PARTITION BY school_id ORDER BY changed_at NULLS FIRST)
)
SELECT school_id, count(state) OVER timeline AS version, school_name, province, department, levels,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY school_id ORDER BY changed_at NULLS FIRST)
QUALIFY present
