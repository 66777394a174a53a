-- Pages from which the parent chain comes back to the page itself, with the loop's size.
WITH RECURSIVE pg AS (
  SELECT DISTINCT site_id, id, post_parent FROM posts WHERE post_type = 'page'
), walk(site_id, id, cur, visited) AS (
  SELECT site_id, id, id, [id] FROM pg
  UNION ALL
  SELECT w.site_id, w.id, p.id, list_append(w.visited, p.id)
  FROM walk w
  JOIN pg c ON c.site_id = w.site_id AND c.id = w.cur
  JOIN pg p ON p.site_id = c.site_id AND p.id = c.post_parent
  WHERE c.post_parent <> 0 AND NOT list_contains(w.visited, p.id)
)
SELECT w.site_id, w.id, CAST(len(w.visited) AS INTEGER) AS cycle_size
FROM walk w JOIN pg c ON c.site_id = w.site_id AND c.id = w.cur
WHERE c.post_parent = w.id
