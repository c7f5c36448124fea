-- Message id and folder of listed images.
, scanned AS (
  SELECT path FROM image_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/\\]*)$', 1), '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'bmp', 'gif', 'webp')),
parts AS (SELECT path, string_split(replace(path, '\', '/'), '/') AS p FROM scanned),
pos AS (SELECT path, p, list_position(p, 'images') AS i FROM parts),
seg AS (SELECT path, p[i + 1] AS folder, regexp_replace(p[i + 2], '\.[^.]*$', '') AS stem FROM pos WHERE i IS NOT NULL AND len(p) >= i + 2)
SELECT path, folder, CAST(stem AS BIGINT) AS message_id FROM seg WHERE regexp_full_match(stem, '[0-9]{1,18}')
