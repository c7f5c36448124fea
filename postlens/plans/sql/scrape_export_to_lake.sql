-- Touched lake partitions after merging the newest posts of each active channel.
, keys AS (SELECT DISTINCT id, channel_name FROM channel_posts),
active AS (SELECT channel_name, coalesce(post_limit, 1000) AS cap FROM channel_list WHERE is_active),
picked AS (
  SELECT channel_name, id FROM (
    SELECT k.channel_name, k.id, a.cap, row_number() OVER (PARTITION BY k.channel_name ORDER BY k.id DESC) AS rank
    FROM keys k JOIN active a USING (channel_name)) WHERE rank <= cap),
placed AS (
  SELECT *, string_split(file_path, '/') AS parts FROM lake_parsed WHERE reason IS NULL),
existing AS (
  SELECT day, folder, message_id, channel_name FROM (
    SELECT parts[len(parts) - 1] AS day, regexp_replace(parts[len(parts)], '\.json$', '') AS folder, message_id, channel_name,
           row_number() OVER (PARTITION BY parts[len(parts) - 1], regexp_replace(parts[len(parts)], '\.json$', ''), message_id
                              ORDER BY written_at DESC, file_path DESC, position DESC) AS rn
    FROM placed) WHERE rn = 1),
batch AS (
  SELECT coalesce(strftime(e.date, '%Y-%m-%d'), '2025-07-01') AS day, e.folder, e.id AS message_id, e.channel_name
  FROM export_latest e JOIN picked p ON p.id = e.id AND p.channel_name = e.channel_name),
touched AS (SELECT DISTINCT day, folder FROM batch)
SELECT day, folder, message_id, channel_name, true AS from_batch FROM batch
UNION ALL
SELECT e.day, e.folder, e.message_id, e.channel_name, false FROM existing e JOIN touched t USING (day, folder)
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.day = e.day AND b.folder = e.folder AND b.message_id = e.message_id)
