-- Each site's latest successful publication (ties: larger id) and its number of successes.
WITH ok AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY published_at DESC, publish_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY site_id) AS publications
  FROM published_files WHERE succeeded
)
SELECT site_id, publish_id, published_at, path, has_gzip, publications FROM ok WHERE rn = 1
