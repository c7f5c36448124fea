-- The export's latest record per post as written to the lake, with its position in the file.
, placed AS (
  SELECT coalesce(strftime(date, '%Y-%m-%d'), '2025-07-01') AS day, folder, id AS message_id, channel_name FROM export_latest)
SELECT day, folder, message_id, channel_name,
       CAST(row_number() OVER (PARTITION BY day, folder ORDER BY message_id, channel_name) - 1 AS INTEGER) AS position
FROM placed
