-- Live and deleted item alternatives per BOM.
WITH stat AS (
  SELECT stlty, stlnr, stlal, stlkn, lkenz,
         CASE WHEN regexp_full_match(stasz, '\s*[0-9]+\s*') THEN TRY_CAST(stasz AS BIGINT) END AS counter
  FROM stas WHERE stlty = 'E')
SELECT stlnr, count(*) AS n_alternatives, count(*) FILTER (WHERE live) AS n_live,
       count(*) - count(*) FILTER (WHERE live) AS n_deleted
FROM (SELECT s.stlnr, s.stlal, s.stlkn, bool_or(coalesce(trim(s.lkenz) = '', false)) AS live
      FROM stat s JOIN (SELECT stlnr, stlal, stlkn, max(counter) AS top FROM stat
                        WHERE counter IS NOT NULL GROUP BY stlnr, stlal, stlkn) m
        ON s.stlnr = m.stlnr AND s.stlal = m.stlal AND s.stlkn = m.stlkn AND s.counter = m.top
      GROUP BY s.stlnr, s.stlal, s.stlkn) g
GROUP BY stlnr
