-- Per term with direct public members (as_of 2026-07-01); categories use publication days.
WITH mem AS (
  SELECT DISTINCT p.site_id, tt.taxonomy, tt.term_id, p.id, CAST(p.post_date AS DATE) AS d,
         CAST(p.post_modified AS DATE) AS m
  FROM posts p
  JOIN term_relationships r ON r.site_id = p.site_id AND r.object_id = p.id
  JOIN term_taxonomy tt ON tt.site_id = r.site_id AND tt.term_taxonomy_id = r.term_taxonomy_id
  WHERE p.post_type = 'post' AND p.post_status = 'publish' AND COALESCE(p.post_password, '') = ''
    AND tt.taxonomy IN ('category', 'post_tag')
), g AS (
  SELECT site_id, taxonomy, term_id, COUNT(*) AS num_posts,
         CASE WHEN taxonomy = 'category' THEN MAX(d) ELSE MAX(m) END AS lastmod,
         date_diff('day', MIN(d), DATE '2026-07-01') AS age
  FROM mem GROUP BY 1, 2, 3
)
SELECT site_id, taxonomy, term_id, num_posts, lastmod,
       CAST(CAST(sign(age) * ((abs(age) * 20000 + num_posts) // (2 * num_posts)) AS DECIMAL(24, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(20, 4)) AS interval_days
FROM g
