-- Declared mandatory columns holding nulls.
SELECT * FROM (
  SELECT 'stg_messages' AS object_name, 'message_id' AS column_name, count(*) FILTER (WHERE message_id IS NULL) AS failures FROM stg_messages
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
) WHERE failures > 0
