-- The detection fact after upserting fresh image summaries over the loaded detections.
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
, summary AS (
  SELECT keys.message_id, keys.folder AS channel_name, keys.path AS image_path,
         CASE WHEN len(k) > 0 THEN list_max(ranked).n ELSE 'none' END AS detected_class,
         CAST(coalesce(list_max(list_transform(k, lambda b: b.confidence)), 0.0) AS VARCHAR) AS score_text,
         CASE WHEN person AND product THEN 'promotional' WHEN product THEN 'product_display'
              WHEN person THEN 'lifestyle' ELSE 'other' END AS image_category,
         CAST(len(k) AS INTEGER) AS num_detections
  FROM keys JOIN flags ON keys.path = flags.image_path),
names AS (SELECT channel_name FROM channel_posts UNION SELECT channel_name FROM channel_list),
slugs AS (
  SELECT channel_name,
         regexp_replace(translate(channel_name, '<>:"/\|?*', '_________'),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS folder
  FROM names WHERE channel_name IS NOT NULL),
single AS (SELECT folder, min(channel_name) AS name FROM slugs GROUP BY folder HAVING count(*) = 1),
both_sides AS (
  SELECT s.message_id, coalesce(g.name, s.channel_name) AS channel_name, s.image_path, s.detected_class, s.score_text,
         s.image_category, s.num_detections, 1 AS p
  FROM summary s LEFT JOIN single g ON s.channel_name = g.folder
  UNION ALL
  SELECT r.message_id, coalesce(g.name, r.channel_name), r.image_path, r.detected_class,
         CAST(r.confidence_score AS VARCHAR), r.image_category, r.num_detections, 0
  FROM raw_detections r LEFT JOIN single g ON r.channel_name = g.folder),
merged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id, channel_name ORDER BY p DESC, image_path DESC NULLS LAST) AS rn
                 FROM both_sides) WHERE rn = 1),
raw2 AS (
  SELECT message_id, channel_name, image_path, detected_class,
         CASE WHEN abs(round(TRY_CAST(score_text AS DECIMAL(38, 18)), 4)) < 10
              THEN CAST(round(TRY_CAST(score_text AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4)) END AS confidence_score,
         image_category, num_detections
  FROM merged)
SELECT r.message_id, f.channel_key, f.date_key, r.detected_class, r.confidence_score, r.image_category,
       r.num_detections, f.views, f.forwards, r.image_path, f.has_image
FROM raw2 r JOIN dim_channels c ON r.channel_name = c.channel_name
JOIN fct_messages f ON f.message_id = r.message_id AND f.channel_key = c.channel_key AND f.has_image
