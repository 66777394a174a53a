-- Public items without a '_redirect_url' meta row (left join, IS NULL).
WITH pub AS (
  SELECT DISTINCT p.site_id, p.id, p.post_type
  FROM posts p
  WHERE p.post_status = 'publish' AND COALESCE(p.post_password, '') = ''
    AND (p.post_type IN ('post', 'page')
         OR EXISTS (SELECT 1 FROM post_types t WHERE t.site_id = p.site_id AND t.post_type = p.post_type
                    AND t.is_public AND NOT t.is_builtin))
)
SELECT DISTINCT pub.site_id, pub.id, pub.post_type
FROM pub
LEFT JOIN postmeta m ON m.site_id = pub.site_id AND m.post_id = pub.id AND m.meta_key = '_redirect_url'
WHERE m.post_id IS NULL
