-- Image summaries as CSV text.
, scanned AS (
  SELECT path FROM image_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/\\]*)$', 1), '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'bmp', 'gif', 'webp')),
parts AS (SELECT path, string_split(replace(path, '\', '/'), '/') AS p FROM scanned),
pos AS (SELECT path, p, list_position(p, 'images') AS i FROM parts),
seg AS (SELECT path, p[i + 1] AS folder, regexp_replace(p[i + 2], '\.[^.]*$', '') AS stem FROM pos WHERE i IS NOT NULL AND len(p) >= i + 2),
keys AS (SELECT path, folder, CAST(stem AS BIGINT) AS message_id FROM seg WHERE regexp_full_match(stem, '[0-9]{1,18}')),
runs AS (
  SELECT image_path, boxes FROM (
    SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY run_at DESC, model_name DESC) AS rn FROM detector_boxes)
  WHERE rn = 1),
kept AS (SELECT image_path, coalesce(list_filter(boxes, lambda b: b.confidence >= 0.25), []) AS k FROM runs),
flags AS (
  SELECT image_path, k,
         coalesce(list_bool_or(list_transform(k, lambda b: coalesce(b.class_id = 0, false))), false) AS person,
         coalesce(list_bool_or(list_transform(k, lambda b: coalesce(b.class_id IN (39, 41) OR b.class_id BETWEEN 46 AND 79, false))), false) AS product,
         list_transform(k, lambda b, i: {'c': b.confidence, 'i': -i, 'n': b.class_name}) AS ranked
  FROM kept)
SELECT CAST(keys.message_id AS VARCHAR) AS message_id, keys.folder AS channel_name, keys.path AS image_path,
       CASE WHEN len(k) > 0 THEN list_max(ranked).n ELSE 'none' END AS detected_class,
       CAST(coalesce(list_max(list_transform(k, lambda b: b.confidence)), 0.0) AS VARCHAR) AS confidence_score,
       CASE WHEN person AND product THEN 'promotional' WHEN product THEN 'product_display'
            WHEN person THEN 'lifestyle' ELSE 'other' END AS image_category,
       CAST(len(k) AS VARCHAR) AS num_detections
FROM keys JOIN flags ON keys.path = flags.image_path
