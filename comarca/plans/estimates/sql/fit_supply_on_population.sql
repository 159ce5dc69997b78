WITH lines AS (
    SELECT age_group, count(*) AS departments,
           if(count(DISTINCT population) > 1,
              covar_pop(schools, population) / var_pop(population), NULL) AS slope,
           avg(schools) - slope * avg(population) AS intercept,
           if(count(DISTINCT schools) > 1, var_pop(schools), NULL) AS spread
    FROM supply_vs_population
    GROUP BY age_group
)
SELECT age_group, departments, slope, intercept,
       1 - avg(pow(schools - intercept - slope * population, 2) / spread) AS r_squared
FROM supply_vs_population
JOIN lines USING (age_group)
GROUP BY ALL
