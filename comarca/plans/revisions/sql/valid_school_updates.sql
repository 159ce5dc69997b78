SELECT DISTINCT *, as_id(school_code) AS school_id
FROM school_updates
WHERE changed_at IS NOT NULL AND change_kind IN ('upsert', 'close') AND school_id IS NOT NULL
