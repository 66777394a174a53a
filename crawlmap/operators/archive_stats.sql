-- Per year, month and day of publication (as_of 2026-07-01); old periods have no signal.
WITH p AS (
  SELECT DISTINCT site_id, id, CAST(post_date AS DATE) AS d, CAST(post_modified AS DATE) AS m
  FROM posts
  WHERE post_type = 'post' AND post_status = 'publish' AND COALESCE(post_password, '') = ''
    AND post_date IS NOT NULL
), g AS (
  SELECT site_id, 'year' AS grain, CAST(date_trunc('year', d) AS DATE) AS period_start, 450 AS cutoff,
         COUNT(*) AS num_posts, MAX(m) AS lastmod, MIN(d) AS first_day FROM p GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT site_id, 'month', CAST(date_trunc('month', d) AS DATE), 45, COUNT(*), MAX(m), MIN(d) FROM p GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT site_id, 'day', d, 10, COUNT(*), MAX(m), MIN(d) FROM p GROUP BY 1, 2, 3, 4
), a AS (
  SELECT *, date_diff('day', first_day, DATE '2026-07-01') AS age FROM g
)
SELECT site_id, grain, period_start, num_posts, lastmod,
       CASE WHEN date_diff('day', period_start, DATE '2026-07-01') > cutoff THEN NULL
            ELSE CAST(CAST(sign(age) * ((abs(age) * 20000 + num_posts) // (2 * num_posts)) AS DECIMAL(24, 0))
                      * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(20, 4)) END AS interval_days
FROM a
