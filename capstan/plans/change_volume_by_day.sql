-- Rows and distinct items changed per source and day.
SELECT 'stpo' AS source, CAST(recordstamp AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT (stlty, stlnr, stlkn)) AS n_items
FROM stpo GROUP BY ALL
UNION ALL
SELECT 'stas', CAST(recordstamp AS DATE), count(*), count(DISTINCT (stlty, stlnr, stlkn))
FROM stas GROUP BY ALL
