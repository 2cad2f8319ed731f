-- Area-years delivered more than once.
SELECT country, year, count(*) AS n_rows,
       count(DISTINCT hospitals) + max(CASE WHEN hospitals IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(DISTINCT (ropu, lmic, population, incidence_of_stroke_per_100001,
                       number_of_patients_per_hospital_per_year, hospitals)) > 1
         OR count(DISTINCT hospitals) + max(CASE WHEN hospitals IS NULL THEN 1 ELSE 0 END) > 1
         AS restated
FROM hospital_history
GROUP BY country, year
HAVING count(*) > 1
