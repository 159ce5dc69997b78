WITH uses AS (
    SELECT 'schools' AS used_for, department FROM schools_before_aliases
    UNION ALL
    SELECT 'centres', department FROM centres_before_aliases
)
SELECT used_for, spelling, replacement,
       (SELECT count(*) FROM uses u WHERE u.used_for = a.used_for AND u.department = a.spelling)
           AS rewritten_rows,
       EXISTS (SELECT 1 FROM department_keys WHERE match_name = a.replacement) AS target_known
FROM department_aliases a
