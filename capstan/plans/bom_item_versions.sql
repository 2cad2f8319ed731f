-- Version history summary per BOM item.

SELECT s.stlty, s.stlnr, s.stlkn, count(*) AS n_rows, count(DISTINCT s.stpoz) AS n_versions,
       max(s.stpoz) AS latest_counter,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stpo d
          WHERE d.stlty = s.stlty AND d.stlnr = s.stlnr AND d.stlkn = s.stlkn
            AND d.stpoz = max(s.stpoz)) x) AS n_latest_rows,
       min(s.recordstamp) AS first_stamp, max(s.recordstamp) AS last_stamp
FROM stpo s GROUP BY s.stlty, s.stlnr, s.stlkn
