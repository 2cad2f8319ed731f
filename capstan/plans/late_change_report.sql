-- BOM item versions stamped earlier than a lower version of the same item.
WITH d AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(stpoz, '[0-9]+') THEN CAST(stpoz AS DECIMAL(38,0)) END AS c
  FROM stpo),
p AS (
  SELECT a.stlty, a.stlnr, a.stlkn, a.stpoz, a.recordstamp,
         (SELECT max(b.recordstamp) FROM d b
          WHERE b.stlty = a.stlty AND b.stlnr = a.stlnr AND b.stlkn = a.stlkn AND b.c < a.c) AS prior_max_stamp
  FROM d a WHERE a.c IS NOT NULL)
SELECT *, CAST(floor((epoch_us(prior_max_stamp) - epoch_us(recordstamp)) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE recordstamp < prior_max_stamp
