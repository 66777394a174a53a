-- Slug path of every page: walk up parents (any status) until parent 0, a missing page,
-- or a page already visited; the walk with the most steps is the page's path.
WITH RECURSIVE pg AS (
  SELECT DISTINCT site_id, id, post_parent, post_name FROM posts WHERE post_type = 'page'
), walk(site_id, id, cur, path, visited, depth) AS (
  SELECT site_id, id, id, post_name, [id], 1 FROM pg
  UNION ALL
  SELECT w.site_id, w.id, p.id, p.post_name || '/' || w.path, list_append(w.visited, p.id), w.depth + 1
  FROM walk w
  JOIN pg c ON c.site_id = w.site_id AND c.id = w.cur
  JOIN pg p ON p.site_id = c.site_id AND p.id = c.post_parent
  WHERE c.post_parent <> 0 AND NOT list_contains(w.visited, p.id)
), top AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id, id ORDER BY depth DESC) AS rn FROM walk
)
SELECT t.site_id, t.id, t.path, t.depth,
       c.post_parent <> 0 AND p.id IS NULL AS broken,
       c.post_parent <> 0 AND p.id IS NOT NULL AS cycle
FROM top t
JOIN pg c ON c.site_id = t.site_id AND c.id = t.cur
LEFT JOIN pg p ON p.site_id = c.site_id AND p.id = c.post_parent
WHERE t.rn = 1
