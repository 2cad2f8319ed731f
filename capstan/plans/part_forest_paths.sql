-- The part table walked as a forest: keys below 20 are roots.
WITH RECURSIVE nodes AS (
  SELECT p.p_partkey, q.p_partkey AS parent_key
  FROM part p LEFT JOIN part q
    ON p.p_partkey >= 20 AND q.p_partkey = CAST(floor((p.p_partkey - 20) / 3) AS BIGINT)),
walk AS (
  SELECT p_partkey, p_partkey AS root_key, 1 AS depth, '/' || CAST(p_partkey AS VARCHAR) AS path
  FROM nodes WHERE p_partkey < 20
  UNION ALL
  SELECT n.p_partkey, w.root_key, w.depth + 1, w.path || '/' || CAST(n.p_partkey AS VARCHAR)
  FROM walk w JOIN nodes n ON n.parent_key = w.p_partkey)
SELECT p_partkey, root_key, depth, path FROM walk
