-- Province, depth and name path of every area, walking parent links to a root.
WITH RECURSIVE walk(id, cur, pid, depth, path) AS (
  SELECT id, id, pid, 1, name FROM areas
  UNION ALL
  SELECT w.id, a.id, a.pid, w.depth + 1, a.name || '/' || w.path
  FROM walk w JOIN areas a ON a.id = w.pid
  WHERE w.pid <> 0 AND w.depth <= (SELECT count(*) FROM areas)
)
SELECT a.id, r.cur AS province_id, r.depth, r.path
FROM areas a LEFT JOIN (SELECT * FROM walk WHERE pid = 0) r ON r.id = a.id
