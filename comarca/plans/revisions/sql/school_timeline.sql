-- Each school's starting row, which has no times, and its updates.
SELECT * FROM clean_school_updates
UNION ALL BY NAME
SELECT school_id, true AS present, school_name, province, department, levels
FROM dedupe_school_register
