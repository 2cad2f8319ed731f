-- Demand and centres needed per input row, unrounded.
SELECT country, lmic, year, population,
       incidence_of_stroke_per_100001 / 100000 * population AS number_of_acute_strokes,
       CASE WHEN r < 1 THEN 1 ELSE r END AS number_of_stroke_centers_needed,
       hospitals
FROM (SELECT *,
             CASE WHEN number_of_patients_per_hospital_per_year <> 0
                  THEN incidence_of_stroke_per_100001 / 100000 * population
                       / number_of_patients_per_hospital_per_year END AS r
      FROM hospital_history) h
