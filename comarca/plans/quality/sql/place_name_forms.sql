WITH uses AS (
    SELECT department AS spelling, 1 AS school FROM school_rows
    UNION ALL BY NAME
    SELECT department AS spelling, 1 AS centre FROM centre_rows
), forms AS (
    SELECT spelling, folded(spelling) AS folded, count(school) AS in_schools,
           count(centre) AS in_centres
    FROM uses
    WHERE spelling IS NOT NULL
    GROUP BY spelling
)
SELECT spelling, folded, titled(folded) AS display, in_schools, in_centres,
       count(*) OVER (PARTITION BY folded) AS variants
FROM forms
