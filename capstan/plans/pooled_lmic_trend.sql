-- Per income group: least squares of hospitals on (year - 2016) and ln(population).
WITH r AS (
  SELECT lmic, hospitals AS y, CAST(year - 2016 AS DOUBLE) AS x1, ln(population) AS x2
  FROM hospital_history
  WHERE hospitals IS NOT NULL AND year IS NOT NULL AND population IS NOT NULL AND population > 0),
s AS (
  SELECT lmic, count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
         var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
         covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy
  FROM r GROUP BY lmic),
b AS (
  SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2
  FROM s WHERE n >= 3 AND s11 * s22 - s12 * s12 > 1e-9 * s11 * s22)
SELECT lmic, n AS n_rows, my - b1 * m1 - b2 * m2 AS intercept, b1 AS year_coef,
       b2 AS log_pop_coef, CASE WHEN syy > 0 THEN (b1 * s1y + b2 * s2y) / syy END AS r2
FROM b
