-- Relevant saves and other site changes in one log.
SELECT DISTINCT site_id, ts, 'save' AS cause, 'save' AS kind, event_id AS source_id
FROM save_events
WHERE NOT is_revision AND can_edit AND post_status IN ('publish', 'trash')
  AND COALESCE(post_password, '') = ''
UNION ALL
SELECT site_id, ts, cause, 'change', change_id FROM site_changes
