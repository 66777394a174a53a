-- Home URL of listing sites with a static front page; lastmod from that page, any status.
SELECT s.site_id, regexp_replace(s.home, '/+$', '') || '/' AS loc,
       (SELECT MAX(CAST(p.post_modified AS DATE)) FROM posts p
        WHERE p.site_id = s.site_id AND p.id = s.page_on_front) AS lastmod,
       'daily' AS changefreq, CAST(0.8 AS DECIMAL(2, 1)) AS priority
FROM sites s
WHERE COALESCE(s.permalink_structure <> '', false)
  AND (COALESCE(s.blog_public, false) OR COALESCE(s.debug, false))
  AND s.show_on_front = 'page' AND COALESCE(s.page_on_front, 0) <> 0
