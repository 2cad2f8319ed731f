-- Current equipment, roots and equipment with English text per plant.
WITH cur AS (SELECT DISTINCT * FROM equz WHERE datbi = '99991231')
SELECT iwerk, count(DISTINCT equnr) AS n_equipment,
       count(DISTINCT equnr) FILTER (WHERE hequi IS NULL OR trim(hequi) = '') AS n_roots,
       count(DISTINCT equnr) FILTER (WHERE EXISTS (
         SELECT 1 FROM eqkt t WHERE t.equnr = cur.equnr AND t.spras = 'E' AND t.eqktx IS NOT NULL))
         AS n_with_english
FROM cur GROUP BY iwerk
