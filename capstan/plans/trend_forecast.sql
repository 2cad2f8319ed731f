-- Rounded projection of each (country, lmic) line for 2023-2030.
WITH lines AS (
  SELECT country, lmic,
         CASE WHEN count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2
              THEN regr_slope(hospitals, year) END AS slope,
         CASE WHEN count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2
              THEN regr_intercept(hospitals, year) END AS intercept
  FROM hospital_history GROUP BY country, lmic)
SELECT country, lmic, CAST(y.range AS INTEGER) AS year,
       round(round(slope * y.range + intercept, 6)) AS hospitals
FROM lines CROSS JOIN range(2023, 2031) y
