-- Forecast capped year by year from 2023 at the rounded centres needed.
WITH RECURSIVE t AS (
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
),
tt AS (SELECT *, CAST(year AS INTEGER) AS yr, number_of_stroke_centers_needed AS need FROM t),
agg AS (
  SELECT country, lmic, population, incidence_of_stroke_per_100001, number_of_patients_per_hospital_per_year, yr,
         max(hospitals) FILTER (WHERE hospitals < need) AS kmax,
         bool_or(NOT coalesce(hospitals < need, false)) AS nonkept,
         max(need) FILTER (WHERE NOT coalesce(hospitals < need, false)) AS nkmax,
         max(hospitals) AS premax
  FROM tt GROUP BY country, lmic, population, incidence_of_stroke_per_100001, number_of_patients_per_hospital_per_year, yr),
rec AS (
  SELECT * FROM (
    SELECT country, lmic, population, incidence_of_stroke_per_100001, number_of_patients_per_hospital_per_year, yr, premax AS m FROM agg WHERE yr = 2022
    UNION ALL
    SELECT a.country, a.lmic, a.population, a.incidence_of_stroke_per_100001, a.number_of_patients_per_hospital_per_year, a.yr, a.kmax FROM agg a
    WHERE a.yr >= 2023 AND NOT EXISTS (
      SELECT 1 FROM agg b WHERE b.yr = a.yr - 1 AND a.country IS NOT DISTINCT FROM b.country AND a.lmic IS NOT DISTINCT FROM b.lmic AND a.population IS NOT DISTINCT FROM b.population AND a.incidence_of_stroke_per_100001 IS NOT DISTINCT FROM b.incidence_of_stroke_per_100001 AND a.number_of_patients_per_hospital_per_year IS NOT DISTINCT FROM b.number_of_patients_per_hospital_per_year))
  UNION ALL
  SELECT a.country, a.lmic, a.population, a.incidence_of_stroke_per_100001, a.number_of_patients_per_hospital_per_year, a.yr,
         greatest(a.kmax, CASE WHEN a.nonkept AND r.m IS NOT NULL
                               THEN greatest(r.m, a.nkmax) END)
  FROM rec r JOIN agg a ON a.yr = r.yr + 1 AND a.yr >= 2023 AND a.country IS NOT DISTINCT FROM r.country AND a.lmic IS NOT DISTINCT FROM r.lmic AND a.population IS NOT DISTINCT FROM r.population AND a.incidence_of_stroke_per_100001 IS NOT DISTINCT FROM r.incidence_of_stroke_per_100001 AND a.number_of_patients_per_hospital_per_year IS NOT DISTINCT FROM r.number_of_patients_per_hospital_per_year)
SELECT tt.country, tt.lmic, tt.population, tt.incidence_of_stroke_per_100001,
       tt.number_of_patients_per_hospital_per_year, tt.number_of_acute_strokes,
       tt.number_of_stroke_centers_needed, tt.year,
       CASE WHEN tt.yr < 2023 THEN tt.hospitals
            WHEN tt.hospitals < tt.need THEN tt.hospitals
            WHEN r.m < tt.need THEN tt.need
            ELSE r.m END AS hospitals
FROM tt LEFT JOIN rec r ON r.yr = tt.yr - 1 AND r.country IS NOT DISTINCT FROM tt.country AND r.lmic IS NOT DISTINCT FROM tt.lmic AND r.population IS NOT DISTINCT FROM tt.population AND r.incidence_of_stroke_per_100001 IS NOT DISTINCT FROM tt.incidence_of_stroke_per_100001 AND r.number_of_patients_per_hospital_per_year IS NOT DISTINCT FROM tt.number_of_patients_per_hospital_per_year
