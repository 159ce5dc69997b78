SELECT c.* REPLACE (coalesce(a.replacement, c.department) AS department)
FROM centres_before_aliases c
LEFT JOIN department_aliases a ON a.used_for = 'centres' AND a.spelling = c.department
