-- Trend fitted on years up to 2019, scored on 2020-2022.
WITH fit AS (
  SELECT country, lmic, regr_slope(hospitals, year) AS slope,
         regr_intercept(hospitals, year) AS intercept
  FROM hospital_history WHERE year <= 2019
  GROUP BY country, lmic
  HAVING count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2),
test AS (SELECT * FROM hospital_history WHERE year BETWEEN 2020 AND 2022 AND hospitals IS NOT NULL)
SELECT t.country, t.lmic, count(*) AS n_test,
       avg(abs(f.slope * t.year + f.intercept - t.hospitals)) AS mae,
       avg(f.slope * t.year + f.intercept - t.hospitals) AS bias
FROM test t JOIN fit f ON t.country = f.country AND t.lmic = f.lmic
GROUP BY t.country, t.lmic
