-- Values repeating in columns declared unique.
SELECT 'dim_channels' AS object_name, 'channel_key' AS column_name, channel_key AS value, count(*) AS occurrences
  FROM dim_channels WHERE channel_key IS NOT NULL GROUP BY channel_key HAVING count(*) > 1
UNION ALL SELECT 'dim_channels', 'channel_name', channel_name, count(*) FROM dim_channels
  WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING count(*) > 1
UNION ALL SELECT 'dim_dates', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_dates
  WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'dim_dates', 'full_date', CAST(full_date AS VARCHAR), count(*) FROM dim_dates
  WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1
UNION ALL SELECT 'fct_messages', 'message_id', CAST(message_id AS VARCHAR), count(*) FROM fct_messages
  WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
