SELECT area, area_name, years_of_age AS age, people AS population
FROM labelled_census_rows
WHERE role = 'detail'
