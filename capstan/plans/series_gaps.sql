-- Years missing strictly inside each area's reported span.
WITH spans AS (SELECT country, min(year) AS lo, max(year) AS hi FROM hospital_history GROUP BY country)
SELECT s.country, CAST(g.y AS INTEGER) AS missing_year
FROM spans s, LATERAL (SELECT unnest(range(s.lo + 1, s.hi)) AS y) g
WHERE NOT EXISTS (SELECT 1 FROM hospital_history h WHERE h.country = s.country AND h.year = g.y)
