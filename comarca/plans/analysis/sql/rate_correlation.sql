SELECT coalesce(r.segment, 'all') AS segment, count(*) AS departments,
       avg(schools_per_1000) AS mean_school_rate, avg(centres_per_1000) AS mean_centre_rate,
       CASE WHEN count(DISTINCT schools_per_1000) > 1 AND count(DISTINCT centres_per_1000) > 1
            THEN corr(schools_per_1000, centres_per_1000) END AS correlation
FROM per_capita_rates r
WHERE schools_per_1000 IS NOT NULL
GROUP BY ROLLUP (r.segment)
