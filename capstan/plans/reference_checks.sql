-- Rows that point at nothing across the spare-parts landing tables.
SELECT 'eqst_no_equipment' AS check_name, count(*) AS n_rows FROM eqst e
  WHERE NOT EXISTS (SELECT 1 FROM equz z WHERE z.equnr = e.equnr)
UNION ALL SELECT 'stpo_no_link', count(*) FROM stpo s
  WHERE NOT EXISTS (SELECT 1 FROM eqst e WHERE e.stlnr = s.stlnr)
UNION ALL SELECT 'stas_no_item', count(*) FROM stas a
  WHERE NOT EXISTS (SELECT 1 FROM stpo s WHERE s.stlty = a.stlty AND s.stlnr = a.stlnr AND s.stlkn = a.stlkn)
UNION ALL SELECT 'stpo_no_status', count(*) FROM stpo s
  WHERE NOT EXISTS (SELECT 1 FROM stas a WHERE s.stlty = a.stlty AND s.stlnr = a.stlnr AND s.stlkn = a.stlkn)
UNION ALL SELECT 'konp_no_condition', count(*) FROM konp k
  WHERE NOT EXISTS (SELECT 1 FROM a909 a WHERE a.knumh = k.knumh)
UNION ALL SELECT 'a909_no_amount', count(*) FROM a909 a
  WHERE NOT EXISTS (SELECT 1 FROM konp k WHERE a.knumh = k.knumh)
UNION ALL SELECT 'ausp_no_link', count(*) FROM ausp u
  WHERE NOT EXISTS (SELECT 1 FROM inob i WHERE i.cuobj = u.objek)
UNION ALL SELECT 'equz_missing_parent', count(*) FROM equz z
  WHERE trim(z.hequi) <> '' AND NOT EXISTS (SELECT 1 FROM equz p WHERE p.equnr = trim(z.hequi))
