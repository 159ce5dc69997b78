SELECT school_id, school_name, province, department, levels, update_id AS last_update_id
FROM school_timeline
QUALIFY present AND row_number() OVER (
    PARTITION BY school_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
