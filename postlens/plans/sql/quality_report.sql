-- All 27 checks with failure counts.
, nn AS (
  SELECT 'stg_messages' AS o, 'message_id' AS c, count(*) FILTER (WHERE message_id IS NULL) AS f FROM stg_messages
  UNION ALL SELECT 'stg_messages', 'channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM stg_messages
  UNION ALL SELECT 'stg_messages', 'message_date', count(*) FILTER (WHERE message_date IS NULL) FROM stg_messages
  UNION ALL SELECT 'dim_channels', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM dim_channels
  UNION ALL SELECT 'dim_channels', 'channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM dim_channels
  UNION ALL SELECT 'dim_dates', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_dates
  UNION ALL SELECT 'dim_dates', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dim_dates
  UNION ALL SELECT 'fct_messages', 'message_id', count(*) FILTER (WHERE message_id IS NULL) FROM fct_messages
  UNION ALL SELECT 'fct_messages', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fct_messages
  UNION ALL SELECT 'fct_messages', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fct_messages
  UNION ALL SELECT 'fct_messages', 'views', count(*) FILTER (WHERE views IS NULL) FROM fct_messages
  UNION ALL SELECT 'fct_messages', 'forwards', count(*) FILTER (WHERE forwards IS NULL) FROM fct_messages
  UNION ALL SELECT 'fct_image_detections', 'message_id', count(*) FILTER (WHERE message_id IS NULL) FROM fct_image_detections
  UNION ALL SELECT 'fct_image_detections', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fct_image_detections
  UNION ALL SELECT 'fct_image_detections', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fct_image_detections
),
uq AS (
  SELECT 'dim_channels' AS o, 'channel_key' AS c, (SELECT count(*) FROM (SELECT channel_key FROM dim_channels WHERE channel_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS f
  UNION ALL SELECT 'dim_channels', 'channel_name', (SELECT count(*) FROM (SELECT channel_name FROM dim_channels WHERE channel_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_dates', 'date_key', (SELECT count(*) FROM (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_dates', 'full_date', (SELECT count(*) FROM (SELECT full_date FROM dim_dates WHERE full_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_messages', 'message_id', (SELECT count(*) FROM (SELECT message_id FROM fct_messages WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
),
rel AS (
  SELECT 'fct_messages' AS o, 'channel_key' AS c, (SELECT count(DISTINCT channel_key) FROM fct_messages WHERE channel_key NOT IN (SELECT channel_key FROM dim_channels)) AS f
  UNION ALL SELECT 'fct_messages', 'date_key', (SELECT count(DISTINCT date_key) FROM fct_messages WHERE date_key NOT IN (SELECT date_key FROM dim_dates))
  UNION ALL SELECT 'fct_image_detections', 'message_id', (SELECT count(DISTINCT message_id) FROM fct_image_detections WHERE message_id NOT IN (SELECT message_id FROM fct_messages))
  UNION ALL SELECT 'fct_image_detections', 'channel_key', (SELECT count(DISTINCT channel_key) FROM fct_image_detections WHERE channel_key NOT IN (SELECT channel_key FROM dim_channels))
  UNION ALL SELECT 'fct_image_detections', 'date_key', (SELECT count(DISTINCT date_key) FROM fct_image_detections WHERE date_key NOT IN (SELECT date_key FROM dim_dates))
)
SELECT check_type, object_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'not_null' AS check_type, o AS object_name, c AS column_name, f AS failures FROM nn
  UNION ALL SELECT 'unique', o, c, f FROM uq
  UNION ALL SELECT 'relationships', o, c, f FROM rel
  UNION ALL SELECT 'no_future_messages', 'stg_messages', 'message_date', (SELECT count(*) FROM stg_messages WHERE message_date > TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'no_negative_views', 'stg_messages', 'views', (SELECT count(*) FROM stg_messages WHERE views < 0))
