WITH RECURSIVE walks AS (
    SELECT used_for, spelling, replacement AS reached, [spelling] AS visited
    FROM department_aliases
    UNION ALL
    SELECT w.used_for, w.spelling, a.replacement, list_append(w.visited, a.spelling)
    FROM walks w
    JOIN department_aliases a ON a.used_for = w.used_for AND a.spelling = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
), ends AS (
    SELECT *, list_contains(visited, reached) AS endless
    FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY used_for, spelling)
)
SELECT used_for, spelling, if(endless, NULL, reached) AS final_name,
       if(endless, NULL, len(visited)) AS hops, endless
FROM ends
