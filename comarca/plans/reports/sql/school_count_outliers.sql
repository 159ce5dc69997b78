SELECT department_id, province, department, schools,
       if(schools < fence_low, 'low', 'high') AS side,
       if(schools < fence_low, fence_low, fence_high) AS fence
FROM fenced_school_counts
WHERE schools < fence_low OR schools > fence_high
