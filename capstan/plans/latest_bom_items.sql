-- Latest stock item versions, ties kept.
WITH latest AS (
  SELECT DISTINCT s.datuv AS valid_from, s.menge AS installed_qty, s.potx1 AS item_text, s.posnr,
         s.stlty AS bom_category, s.stlnr AS bill_of_material, s.stlkn AS bom_item_node_number,
         s.idnrk AS material, s.erskz AS spare_part_indicator, s.clszu AS classification_number,
         s.stpoz AS internal_counter_stpo, s.stlty || s.stlnr || s.clszu AS stpo_key,
         s.stlkn || s.stlnr || s.stlty AS stat_key
  FROM stpo s
  JOIN (SELECT stlty, stlnr, stlkn, max(stpoz) AS top FROM stpo
        WHERE stlty = 'E' AND postp = 'L' GROUP BY stlty, stlnr, stlkn) m
    ON s.stlty = m.stlty AND s.stlnr = m.stlnr AND s.stlkn = m.stlkn AND s.stpoz = m.top
  WHERE s.stlty = 'E' AND s.postp = 'L')
SELECT * FROM latest
