-- Least-squares line of hospitals on year per (country, lmic).
SELECT country, lmic,
       CASE WHEN count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2
            THEN regr_slope(hospitals, year) END AS slope,
       CASE WHEN count(DISTINCT year) FILTER (WHERE hospitals IS NOT NULL) >= 2
            THEN regr_intercept(hospitals, year) END AS intercept,
       count(*) FILTER (WHERE hospitals IS NOT NULL AND year IS NOT NULL) AS n_points
FROM hospital_history
GROUP BY country, lmic
