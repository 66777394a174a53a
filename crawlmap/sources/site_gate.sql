-- Built at all (has a URL template) and allowed to list entries (public or debug).
SELECT site_id,
       COALESCE(permalink_structure <> '', false) AS active,
       COALESCE(permalink_structure <> '', false)
         AND (COALESCE(blog_public, false) OR COALESCE(debug, false)) AS lists_entries
FROM sites
