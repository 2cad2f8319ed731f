-- Rows, exact repeats and conflicting natural keys per landing table.
SELECT * FROM (
  SELECT 'hospital_history' AS table_name, (SELECT count(*) FROM hospital_history) AS n_rows,
         (SELECT count(*) FROM hospital_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_history)) AS n_repeats,
         (SELECT count(*) FROM (SELECT country, year FROM (SELECT DISTINCT * FROM hospital_history) GROUP BY ALL HAVING count(*) >= 2)) AS n_conflicting_keys
  UNION ALL SELECT 'equz', (SELECT count(*) FROM equz), (SELECT count(*) FROM equz) - (SELECT count(*) FROM (SELECT DISTINCT * FROM equz)),
         (SELECT count(*) FROM (SELECT equnr, datbi FROM (SELECT DISTINCT * FROM equz) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'eqkt', (SELECT count(*) FROM eqkt), (SELECT count(*) FROM eqkt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eqkt)),
         (SELECT count(*) FROM (SELECT equnr, spras FROM (SELECT DISTINCT * FROM eqkt) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'equi', (SELECT count(*) FROM equi), (SELECT count(*) FROM equi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM equi)),
         (SELECT count(*) FROM (SELECT equnr FROM (SELECT DISTINCT * FROM equi) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'eqst', (SELECT count(*) FROM eqst), (SELECT count(*) FROM eqst) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eqst)),
         (SELECT count(*) FROM (SELECT equnr, werks, stlan FROM (SELECT DISTINCT * FROM eqst) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'stpo', (SELECT count(*) FROM stpo), (SELECT count(*) FROM stpo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stpo)),
         (SELECT count(*) FROM (SELECT stlty, stlnr, stlkn, stpoz FROM (SELECT DISTINCT * FROM stpo) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'stas', (SELECT count(*) FROM stas), (SELECT count(*) FROM stas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stas)),
         (SELECT count(*) FROM (SELECT stlty, stlnr, stlal, stlkn, stasz FROM (SELECT DISTINCT * FROM stas) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'a909', (SELECT count(*) FROM a909), (SELECT count(*) FROM a909) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a909)),
         (SELECT count(*) FROM (SELECT knumh FROM (SELECT DISTINCT * FROM a909) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'konp', (SELECT count(*) FROM konp), (SELECT count(*) FROM konp) - (SELECT count(*) FROM (SELECT DISTINCT * FROM konp)),
         (SELECT count(*) FROM (SELECT knumh, kopos FROM (SELECT DISTINCT * FROM konp) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'inob', (SELECT count(*) FROM inob), (SELECT count(*) FROM inob) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inob)),
         (SELECT count(*) FROM (SELECT cuobj FROM (SELECT DISTINCT * FROM inob) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'ausp', (SELECT count(*) FROM ausp), (SELECT count(*) FROM ausp) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ausp)),
         (SELECT count(*) FROM (SELECT objek, atinn, atzhl, klart FROM (SELECT DISTINCT * FROM ausp) GROUP BY ALL HAVING count(*) >= 2))
  UNION ALL SELECT 'mbew', (SELECT count(*) FROM mbew), (SELECT count(*) FROM mbew) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mbew)),
         (SELECT count(*) FROM (SELECT matnr, bwkey, bwtar FROM (SELECT DISTINCT * FROM mbew) GROUP BY ALL HAVING count(*) >= 2))
) t
