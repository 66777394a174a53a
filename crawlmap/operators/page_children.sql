-- Published child pages of every page, one level deep.
SELECT pg.site_id, pg.id, COUNT(DISTINCT c.id) AS children, COUNT(DISTINCT c.id) > 0 AS has_children
FROM (SELECT DISTINCT site_id, id FROM posts WHERE post_type = 'page') pg
LEFT JOIN posts c ON c.site_id = pg.site_id AND c.post_parent = pg.id
                 AND c.post_type = 'page' AND c.post_status = 'publish'
GROUP BY pg.site_id, pg.id
