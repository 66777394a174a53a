-- Days per change of each public item (as_of 2026-07-01), rounded half up to 4 places.
WITH pub AS (
  SELECT DISTINCT p.site_id, p.id, p.post_date, p.post_modified
  FROM posts p
  WHERE p.post_status = 'publish' AND COALESCE(p.post_password, '') = ''
    AND (p.post_type IN ('post', 'page')
         OR EXISTS (SELECT 1 FROM post_types t WHERE t.site_id = p.site_id AND t.post_type = p.post_type
                    AND t.is_public AND NOT t.is_builtin))
), rev AS (
  SELECT r.site_id, r.post_parent AS id, COUNT(DISTINCT CAST(r.post_date AS DATE)) AS n
  FROM posts r
  JOIN posts p ON p.site_id = r.site_id AND p.id = r.post_parent AND p.post_type <> 'revision'
  WHERE r.post_type = 'revision'
    AND date_diff('day', CAST(p.post_date AS DATE), CAST(r.post_date AS DATE)) > 2
    AND CAST(r.post_date AS DATE) > DATE '2025-07-01'
  GROUP BY 1, 2
), q AS (
  SELECT pub.site_id, pub.id, COALESCE(rev.n, 0) AS revision_days,
         date_diff('day', CAST(pub.post_date AS DATE), DATE '2026-07-01') AS age,
         CAST(pub.post_modified AS DATE) AS lastmod
  FROM pub LEFT JOIN rev ON rev.site_id = pub.site_id AND rev.id = pub.id
), v AS (
  SELECT *, CASE WHEN revision_days > 0 AND age IS NOT NULL THEN
           CAST(CAST(sign(age) * ((abs(age) * 20000 + revision_days) // (2 * revision_days)) AS DECIMAL(24, 0))
                * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(20, 4)) END AS interval_days
  FROM q
)
SELECT site_id, id, revision_days, interval_days, lastmod,
       CASE WHEN interval_days IS NULL THEN 'yearly' WHEN interval_days <= 3.5 THEN 'daily'
            WHEN interval_days <= 14 THEN 'weekly' WHEN interval_days <= 91 THEN 'monthly'
            ELSE 'yearly' END AS changefreq
FROM v
