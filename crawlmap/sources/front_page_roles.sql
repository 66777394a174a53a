-- Static front page and blog page ids, or 0 when the site shows posts on front.
SELECT site_id,
       CASE WHEN show_on_front = 'page' THEN COALESCE(page_on_front, 0) ELSE 0 END AS front_page_id,
       CASE WHEN show_on_front = 'page' THEN COALESCE(page_for_posts, 0) ELSE 0 END AS blog_page_id
FROM sites
