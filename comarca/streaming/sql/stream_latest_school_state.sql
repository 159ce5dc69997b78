SELECT school_id, update_id AS last_update_id, changed_at, change_kind = 'upsert' AS is_open,
       if(is_open, school_name, NULL) AS school_name,
       count(*) OVER (PARTITION BY school_id) AS updates
FROM valid_school_updates
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY changed_at DESC, update_id DESC) = 1
