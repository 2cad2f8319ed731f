-- Class-23 links and values written differently.

SELECT i.cuobj, i.klart AS inob_klart, a.klart AS ausp_klart, a.atinn, count(*) AS n_values
FROM inob i JOIN ausp a ON i.cuobj = a.objek
WHERE TRY_CAST(i.klart AS DECIMAL(38,0)) = 23 AND TRY_CAST(a.klart AS DECIMAL(38,0)) = 23
  AND i.klart <> a.klart
GROUP BY i.cuobj, i.klart, a.klart, a.atinn
