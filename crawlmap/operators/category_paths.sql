-- Slug path of every category through its ancestor categories (missing slug: null path).
WITH RECURSIVE cat AS (
  SELECT site_id, term_id, MIN(parent) AS parent FROM term_taxonomy
  WHERE taxonomy = 'category' GROUP BY site_id, term_id
), slug AS (
  SELECT DISTINCT site_id, term_id, slug FROM terms
), node AS (
  SELECT c.site_id, c.term_id, c.parent, s.slug FROM cat c
  LEFT JOIN slug s ON s.site_id = c.site_id AND s.term_id = c.term_id
), walk(site_id, term_id, cur, path, visited, depth) AS (
  SELECT site_id, term_id, term_id, slug, [term_id], 1 FROM node
  UNION ALL
  SELECT w.site_id, w.term_id, p.term_id, p.slug || '/' || w.path, list_append(w.visited, p.term_id), w.depth + 1
  FROM walk w
  JOIN node c ON c.site_id = w.site_id AND c.term_id = w.cur
  JOIN node p ON p.site_id = c.site_id AND p.term_id = c.parent
  WHERE c.parent <> 0 AND NOT list_contains(w.visited, p.term_id)
)
SELECT site_id, term_id, path, depth FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id, term_id ORDER BY depth DESC) AS rn FROM walk
) WHERE rn = 1
