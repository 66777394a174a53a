-- Public items minus those with '_widgets_exclude' and no '_widgets_exception'.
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
LEFT JOIN postmeta hide ON hide.site_id = pub.site_id AND hide.post_id = pub.id AND hide.meta_key = '_widgets_exclude'
LEFT JOIN postmeta keep ON keep.site_id = pub.site_id AND keep.post_id = pub.id AND keep.meta_key = '_widgets_exception'
WHERE hide.post_id IS NULL OR keep.post_id IS NOT NULL
