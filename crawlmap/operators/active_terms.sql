-- Tags linked to a published post; categories that are, or are an ancestor of, such a
-- category; the site's main category left out.
WITH RECURSIVE used AS (
  SELECT DISTINCT p.site_id, tt.taxonomy, tt.term_id
  FROM posts p
  JOIN term_relationships r ON r.site_id = p.site_id AND r.object_id = p.id
  JOIN term_taxonomy tt ON tt.site_id = r.site_id AND tt.term_taxonomy_id = r.term_taxonomy_id
  WHERE p.post_type = 'post' AND p.post_status = 'publish' AND tt.taxonomy IN ('category', 'post_tag')
), cat AS (
  SELECT site_id, term_id, MIN(parent) AS parent FROM term_taxonomy
  WHERE taxonomy = 'category' GROUP BY site_id, term_id
), up(site_id, term_id, visited) AS (
  SELECT site_id, term_id, [term_id] FROM used WHERE taxonomy = 'category'
  UNION ALL
  SELECT u.site_id, p.term_id, list_append(u.visited, p.term_id)
  FROM up u
  JOIN cat c ON c.site_id = u.site_id AND c.term_id = u.term_id
  JOIN cat p ON p.site_id = c.site_id AND p.term_id = c.parent
  WHERE c.parent <> 0 AND NOT list_contains(u.visited, p.term_id)
), active AS (
  SELECT DISTINCT site_id, 'category' AS taxonomy, term_id FROM up
  UNION
  SELECT site_id, taxonomy, term_id FROM used WHERE taxonomy = 'post_tag'
)
SELECT a.site_id, a.taxonomy, a.term_id, t.slug
FROM active a
JOIN sites s ON s.site_id = a.site_id
LEFT JOIN (SELECT DISTINCT site_id, term_id, slug FROM terms) t ON t.site_id = a.site_id AND t.term_id = a.term_id
WHERE NOT (a.taxonomy = 'category' AND COALESCE(s.main_cat_id, 0) <> 0 AND a.term_id = s.main_cat_id)
