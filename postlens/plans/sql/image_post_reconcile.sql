-- Stored image files against posts that should have images.
, scanned AS (
  SELECT path FROM image_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/\\]*)$', 1), '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'bmp', 'gif', 'webp')),
parts AS (SELECT path, string_split(replace(path, '\', '/'), '/') AS p FROM scanned),
pos AS (SELECT path, p, list_position(p, 'images') AS i FROM parts),
seg AS (SELECT path, p[i + 1] AS folder, regexp_replace(p[i + 2], '\.[^.]*$', '') AS stem FROM pos WHERE i IS NOT NULL AND len(p) >= i + 2),
files AS (SELECT folder, CAST(stem AS BIGINT) AS message_id, count(*) AS files FROM seg WHERE regexp_full_match(stem, '[0-9]{1,18}') GROUP BY 1, 2),
img AS (SELECT DISTINCT folder, id AS message_id FROM posts WHERE post_image)
SELECT coalesce(f.folder, i.folder) AS folder, coalesce(f.message_id, i.message_id) AS message_id,
       f.folder IS NOT NULL AS has_file, i.folder IS NOT NULL AS has_post, coalesce(f.files, 0) AS files
FROM files f FULL OUTER JOIN img i ON f.folder = i.folder AND f.message_id = i.message_id
