-- Images the scraper must hold and whether each is stored.
, img AS (
  SELECT id AS message_id, channel_name, any_value(folder) AS folder FROM posts GROUP BY 1, 2 HAVING bool_or(post_image)),
targets AS (SELECT message_id, channel_name, 'data/raw/images/' || folder || '/' || CAST(message_id AS VARCHAR) || '.jpg' AS target_path FROM img),
files AS (SELECT replace(path, '\', '/') AS p FROM image_files)
SELECT message_id, channel_name, target_path,
       EXISTS (SELECT 1 FROM files WHERE p = target_path OR suffix(p, '/' || target_path)) AS stored
FROM targets
