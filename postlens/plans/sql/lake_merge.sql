-- The lake after merging the export batch.
, placed AS (
  SELECT *, string_split(file_path, '/') AS parts FROM lake_parsed WHERE reason IS NULL),
existing AS (
  SELECT day, folder, message_id, channel_name FROM (
    SELECT parts[len(parts) - 1] AS day, regexp_replace(parts[len(parts)], '\.json$', '') AS folder, message_id, channel_name,
           row_number() OVER (PARTITION BY parts[len(parts) - 1], regexp_replace(parts[len(parts)], '\.json$', ''), message_id
                              ORDER BY written_at DESC, file_path DESC, position DESC) AS rn
    FROM placed) WHERE rn = 1),
batch AS (
  SELECT coalesce(strftime(date, '%Y-%m-%d'), '2025-07-01') AS day, folder, id AS message_id, channel_name FROM export_latest)
SELECT day, folder, message_id, channel_name, true AS from_batch FROM batch
UNION ALL
SELECT e.day, e.folder, e.message_id, e.channel_name, false FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.day = e.day AND b.folder = e.folder AND b.message_id = e.message_id)
