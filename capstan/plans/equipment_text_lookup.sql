-- Current equipment of the two plants with their English texts.
SELECT e.equnr, t.eqktx
FROM (SELECT DISTINCT equnr FROM equz
      WHERE datbi = '99991231' AND eqlfn = '001' AND iwerk IN ('1100', '2800')) e
LEFT JOIN (SELECT DISTINCT equnr, eqktx FROM eqkt WHERE spras = 'E') t ON e.equnr = t.equnr
