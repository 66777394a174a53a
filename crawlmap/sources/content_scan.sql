-- Posts, one row per distinct row, null passwords read as ''.
SELECT DISTINCT site_id, id, post_author, post_name, post_type, post_status,
       COALESCE(post_password, '') AS post_password, post_parent, post_date, post_modified
FROM posts
