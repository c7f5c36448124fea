-- Foreign keys without a parent row.
SELECT 'fct_messages' AS object_name, 'channel_key' AS column_name, channel_key AS value, count(*) AS orphans
  FROM fct_messages WHERE channel_key IS NOT NULL AND channel_key NOT IN (SELECT channel_key FROM dim_channels WHERE channel_key IS NOT NULL) GROUP BY channel_key
UNION ALL SELECT 'fct_messages', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM fct_messages
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL) GROUP BY date_key
UNION ALL SELECT 'fct_image_detections', 'message_id', CAST(message_id AS VARCHAR), count(*) FROM fct_image_detections
  WHERE message_id IS NOT NULL AND message_id NOT IN (SELECT message_id FROM fct_messages WHERE message_id IS NOT NULL) GROUP BY message_id
UNION ALL SELECT 'fct_image_detections', 'channel_key', channel_key, count(*) FROM fct_image_detections
  WHERE channel_key IS NOT NULL AND channel_key NOT IN (SELECT channel_key FROM dim_channels WHERE channel_key IS NOT NULL) GROUP BY channel_key
UNION ALL SELECT 'fct_image_detections', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM fct_image_detections
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_dates WHERE date_key IS NOT NULL) GROUP BY date_key
