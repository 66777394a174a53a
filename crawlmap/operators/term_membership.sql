-- Direct links of public posts to categories and tags.
SELECT DISTINCT p.site_id, tt.taxonomy, tt.term_id, p.id AS post_id
FROM posts p
JOIN term_relationships r ON r.site_id = p.site_id AND r.object_id = p.id
JOIN term_taxonomy tt ON tt.site_id = r.site_id AND tt.term_taxonomy_id = r.term_taxonomy_id
WHERE p.post_type = 'post' AND p.post_status = 'publish' AND COALESCE(p.post_password, '') = ''
  AND tt.taxonomy IN ('category', 'post_tag')
