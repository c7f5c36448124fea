-- Newest posts of each active listed channel, up to its limit.
, keys AS (SELECT DISTINCT id, channel_name FROM channel_posts),
active AS (SELECT channel_name, coalesce(post_limit, 1000) AS cap FROM channel_list WHERE is_active)
SELECT channel_name, message_id, rank FROM (
  SELECT k.channel_name, k.id AS message_id, a.cap,
         CAST(row_number() OVER (PARTITION BY k.channel_name ORDER BY k.id DESC) AS INTEGER) AS rank
  FROM keys k JOIN active a USING (channel_name)) WHERE rank <= cap
