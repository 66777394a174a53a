-- Published, unprotected posts, pages and items of public custom types.
SELECT DISTINCT p.site_id, p.id, p.post_type, p.post_author, p.post_name, p.post_parent,
       p.post_date, p.post_modified
FROM posts p
WHERE p.post_status = 'publish' AND COALESCE(p.post_password, '') = ''
  AND (p.post_type IN ('post', 'page')
       OR EXISTS (SELECT 1 FROM post_types t
                  WHERE t.site_id = p.site_id AND t.post_type = p.post_type
                    AND t.is_public AND NOT t.is_builtin))
