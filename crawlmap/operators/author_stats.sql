-- Per author: public posts of type 'post' (as_of 2026-07-01).
WITH p AS (
  SELECT DISTINCT site_id, id, post_author, post_date, post_modified
  FROM posts WHERE post_type = 'post' AND post_status = 'publish' AND COALESCE(post_password, '') = ''
), g AS (
  SELECT site_id, post_author, COUNT(*) AS num_posts, MAX(CAST(post_modified AS DATE)) AS lastmod,
         date_diff('day', MIN(CAST(post_date AS DATE)), DATE '2026-07-01') AS age
  FROM p GROUP BY site_id, post_author
)
SELECT site_id, post_author, num_posts, lastmod,
       CAST(CAST(sign(age) * ((abs(age) * 20000 + num_posts) // (2 * num_posts)) AS DECIMAL(24, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(20, 4)) AS interval_days
FROM g
