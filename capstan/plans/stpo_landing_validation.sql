-- Raw BOM item rows failing at least one check, with the failed checks in order.
SELECT * FROM (
  SELECT stlty, stlnr, stlkn, stpoz, datuv, idnrk, menge, potx1,
         list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(datuv, '[0-9]{8}')
                                  AND try_strptime(datuv, '%Y%m%d') IS NOT NULL, false) THEN 'bad_datuv' END,
           CASE WHEN NOT coalesce(regexp_full_match(stpoz, '[0-9]+'), false) THEN 'bad_counter' END,
           CASE WHEN menge IS NULL OR menge < 0 THEN 'bad_quantity' END,
           CASE WHEN idnrk IS NULL OR trim(idnrk) = '' THEN 'no_material' END,
           CASE WHEN length(potx1) > 40 THEN 'long_text' END], lambda x: x IS NOT NULL) AS reasons
  FROM stpo) s
WHERE len(reasons) > 0
