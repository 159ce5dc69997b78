SELECT register, province, department,
       if(province_id IS NULL, 'unknown_province', 'unknown_department') AS reason,
       count(*) AS lost_rows
FROM unplaced_rows
GROUP BY ALL
