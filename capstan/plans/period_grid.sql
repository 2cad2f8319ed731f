-- Distinct area attribute tuples times the forecast years 2023-2030.
SELECT t.*, y.year
FROM (SELECT DISTINCT country, lmic, population, incidence_of_stroke_per_100001,
                      number_of_patients_per_hospital_per_year
      FROM hospital_history) t
CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2023, 2031)) y
