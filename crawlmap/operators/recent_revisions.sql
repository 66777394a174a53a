-- Distinct revision days more than two days after publication and within a year of 2026-07-01.
SELECT DISTINCT r.site_id, r.post_parent AS post_id, CAST(r.post_date AS DATE) AS rev_day
FROM posts r
JOIN posts p ON p.site_id = r.site_id AND p.id = r.post_parent AND p.post_type <> 'revision'
WHERE r.post_type = 'revision'
  AND date_diff('day', CAST(p.post_date AS DATE), CAST(r.post_date AS DATE)) > 2
  AND CAST(r.post_date AS DATE) > DATE '2025-07-01'
