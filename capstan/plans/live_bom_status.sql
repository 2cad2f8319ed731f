-- Latest status per item alternative when not deleted.
WITH stat AS (
  SELECT stlty, stlnr, stlal, stlkn, lkenz,
         CASE WHEN regexp_full_match(stasz, '\s*[0-9]+\s*') THEN TRY_CAST(stasz AS BIGINT) END AS counter
  FROM stas WHERE stlty = 'E'),
live AS (
  SELECT DISTINCT s.stlty AS bom_category, s.stlnr AS bill_of_material, s.stlal AS alternative_bom,
         s.stlkn AS bom_item_node_number, s.counter AS internal_counter_stas,
         s.lkenz AS stas_deletion_indicator, s.stlkn || s.stlnr || s.stlty AS stat_key
  FROM stat s
  JOIN (SELECT stlty, stlnr, stlal, stlkn, max(counter) AS top FROM stat
        GROUP BY stlty, stlnr, stlal, stlkn) m
    ON s.stlty = m.stlty AND s.stlnr = m.stlnr AND s.stlal = m.stlal AND s.stlkn = m.stlkn
   AND s.counter = m.top
  WHERE trim(s.lkenz) = '')
SELECT * FROM live
