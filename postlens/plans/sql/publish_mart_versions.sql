-- Channels of the marts before and after the export is loaded.
, loads AS (
  SELECT 1 AS version, message_id, channel_name, message_date, coalesce(views, 0) AS views, coalesce(length(trim(image_path, ' ')) > 0, false) AS has_image
  FROM lake_current WHERE message_date IS NOT NULL
  UNION ALL
  SELECT 2, message_id, channel_name, message_date, views, has_image FROM stg_messages),
facts AS (
  SELECT l.*, r.message_id IS NOT NULL AND has_image AS detected
  FROM loads l JOIN dim_dates d ON CAST(l.message_date AS DATE) = d.full_date
  LEFT JOIN raw_detections r ON r.message_id = l.message_id AND r.channel_name = l.channel_name),
channels AS (SELECT version, channel_name, count(*) AS total_messages FROM loads GROUP BY ALL)
SELECT c.version, c.version = 2 AS is_current, c.channel_name, any_value(c.total_messages) AS total_messages, count(f.message_id) AS fact_messages,
       CAST(coalesce(sum(f.views), 0) AS BIGINT) AS total_views, count_if(coalesce(f.detected, false)) AS image_detections
FROM channels c LEFT JOIN facts f ON f.version = c.version AND f.channel_name = c.channel_name GROUP BY c.version, c.channel_name
