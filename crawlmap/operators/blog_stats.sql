-- Whole-site totals over public posts (as_of 2026-07-01).
WITH p AS (
  SELECT DISTINCT site_id, id, COALESCE(post_password, '') = '' AS open, post_date, post_modified
  FROM posts WHERE post_type = 'post' AND post_status = 'publish'
), g AS (
  SELECT site_id, COUNT(*) FILTER (WHERE open) AS num_posts, COUNT(*) FILTER (WHERE NOT open) AS protected_posts,
         MAX(CAST(post_modified AS DATE)) FILTER (WHERE open) AS lastmod,
         date_diff('day', MIN(CAST(post_date AS DATE)) FILTER (WHERE open), DATE '2026-07-01') AS age
  FROM p GROUP BY site_id
)
SELECT site_id, num_posts, protected_posts, lastmod,
       CAST(CAST(sign(age) * ((abs(age) * 20000 + num_posts) // (2 * num_posts)) AS DECIMAL(24, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(20, 4)) AS interval_days
FROM g WHERE num_posts > 0
