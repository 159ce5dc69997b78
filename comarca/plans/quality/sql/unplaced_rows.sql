-- The cleaned rows without a department; province_id is null if the province is unknown too.
SELECT 'centres' AS register, c.province, c.department, p.province_id
FROM clean_centres c
JOIN build_centres USING (centre_id)
LEFT JOIN build_provinces p ON p.province_id = as_integer(c.province_code)
WHERE department_id IS NULL
UNION ALL
SELECT 'schools', s.province, s.department,
       (SELECT min(province_id) FROM build_provinces p WHERE p.province = s.province)
FROM placed_schools s
WHERE department_id IS NULL
