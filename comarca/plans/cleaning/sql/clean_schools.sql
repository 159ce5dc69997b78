SELECT s.* REPLACE (coalesce(p.replacement, s.province) AS province,
                    coalesce(d.replacement, s.department) AS department)
FROM schools_before_aliases s
LEFT JOIN department_aliases d ON d.used_for = 'schools' AND d.spelling = s.department
LEFT JOIN province_aliases p ON p.used_for = 'schools' AND p.spelling = s.province
