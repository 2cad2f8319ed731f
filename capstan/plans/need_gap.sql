-- Shortfall of centres against need per distinct reported row.
WITH d AS (SELECT DISTINCT * FROM hospital_history),
r AS (SELECT *, CASE WHEN number_of_patients_per_hospital_per_year <> 0
                     THEN incidence_of_stroke_per_100001 / 100000 * population
                          / number_of_patients_per_hospital_per_year END AS ratio FROM d),
n AS (SELECT *, CASE WHEN ratio < 1 THEN 1 ELSE ratio END AS need FROM r)
SELECT country, lmic, year, need, hospitals, need - hospitals AS gap, hospitals >= need AS covered
FROM n
