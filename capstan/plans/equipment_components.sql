-- Connected groups of current equipment over undirected parent links.
WITH RECURSIVE nodes AS (SELECT DISTINCT equnr FROM equz WHERE datbi = '99991231'),
edges AS (
  SELECT DISTINCT equnr AS a, hequi AS b FROM equz
  WHERE datbi = '99991231' AND trim(hequi) <> '' AND hequi IN (SELECT equnr FROM nodes)),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
  SELECT equnr, equnr FROM nodes
  UNION
  SELECT r.node, u.b FROM reach r JOIN und u ON u.a = r.other)
SELECT node AS equnr, min(other) AS component, count(DISTINCT other) AS component_size
FROM reach GROUP BY node
