-- Permitted, non-revision saves of published or trashed, unprotected content.
SELECT DISTINCT event_id, site_id, ts, post_id, post_status
FROM save_events
WHERE NOT is_revision AND can_edit AND post_status IN ('publish', 'trash')
  AND COALESCE(post_password, '') = ''
