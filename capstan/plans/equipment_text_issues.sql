-- English texts that make odd labels.
SELECT * FROM (
  SELECT equnr, eqktx,
         list_filter([CASE WHEN eqktx IS NULL THEN 'null' END,
                       CASE WHEN trim(eqktx) = '' THEN 'blank' END,
                       CASE WHEN eqktx LIKE ' %' OR eqktx LIKE '% ' THEN 'padded' END,
                       CASE WHEN eqktx LIKE '%/%' THEN 'slash' END,
                       CASE WHEN regexp_matches(eqktx, '[^\x00-\x7F]') THEN 'non_ascii' END],
                      lambda x: x IS NOT NULL) AS issues
  FROM (SELECT DISTINCT * FROM eqkt WHERE spras = 'E') d) s
WHERE len(issues) > 0
