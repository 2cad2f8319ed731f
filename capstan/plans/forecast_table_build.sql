-- Actual rows plus rounded, uncapped forecasts for 2023-2030.
WITH h AS (
  SELECT *,
         incidence_of_stroke_per_100001 / 100000 * population AS demand,
         CASE WHEN number_of_patients_per_hospital_per_year <> 0
              THEN incidence_of_stroke_per_100001 / 100000 * population
                   / number_of_patients_per_hospital_per_year END AS r
  FROM hospital_history),
n AS (SELECT *, CASE WHEN r < 1 THEN 1 ELSE r END AS need FROM h),
lines AS (
  SELECT country,
         CASE WHEN count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2
              THEN regr_slope(hospitals, year) END AS slope,
         CASE WHEN count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2
              THEN regr_intercept(hospitals, year) END AS intercept
  FROM hospital_history GROUP BY country, lmic),
grid AS (
  SELECT DISTINCT country, lmic, population, incidence_of_stroke_per_100001,
         number_of_patients_per_hospital_per_year, demand, need
  FROM n)
SELECT country, lmic, population, incidence_of_stroke_per_100001,
       number_of_patients_per_hospital_per_year,
       round(demand) AS number_of_acute_strokes,
       round(need) AS number_of_stroke_centers_needed,
       CAST(year AS VARCHAR) AS year, hospitals
FROM n
UNION ALL
SELECT g.country, g.lmic, g.population, g.incidence_of_stroke_per_100001,
       g.number_of_patients_per_hospital_per_year,
       round(g.demand), round(g.need), CAST(y.range AS VARCHAR),
       round(round(l.slope * y.range + l.intercept, 6))
FROM grid g CROSS JOIN range(2023, 2031) y
LEFT JOIN lines l ON g.country = l.country
