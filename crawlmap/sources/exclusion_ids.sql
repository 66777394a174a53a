-- Exclusion ids: keep digits and commas, split on commas, drop empty or oversized items.
WITH opts AS (
  SELECT site_id,
         CASE WHEN json_valid(options_json) AND json_type(options_json) = 'OBJECT'
              THEN json_extract_string(options_json, '$.exclude_pages') END AS exclude_pages
  FROM sites
), items AS (
  SELECT site_id, unnest(string_split(regexp_replace(COALESCE(exclude_pages, ''), '[^0-9,]', '', 'g'), ',')) AS item
  FROM opts
)
SELECT DISTINCT site_id, TRY_CAST(item AS BIGINT) AS post_id
FROM items
WHERE item <> '' AND TRY_CAST(item AS BIGINT) IS NOT NULL
