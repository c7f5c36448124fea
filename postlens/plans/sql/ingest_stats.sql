-- Scrape batch statistics per channel and in total.
, batch AS (SELECT DISTINCT id, channel_name FROM channel_posts WHERE fetched_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00'),
known AS (SELECT DISTINCT message_id, channel_name FROM lake_parsed WHERE reason IS NULL),
img AS (SELECT id, channel_name FROM posts GROUP BY 1, 2 HAVING bool_or(post_image)),
per AS (
  SELECT b.channel_name, count(*) AS messages,
         count(*) FILTER (WHERE k.message_id IS NULL) AS new_messages,
         count(*) FILTER (WHERE i.id IS NOT NULL) AS images
  FROM batch b LEFT JOIN known k ON k.message_id = b.id AND k.channel_name = b.channel_name
  LEFT JOIN img i ON i.id = b.id AND i.channel_name = b.channel_name
  GROUP BY b.channel_name)
SELECT * FROM per
UNION ALL SELECT NULL, CAST(sum(messages) AS BIGINT), CAST(sum(new_messages) AS BIGINT), CAST(sum(images) AS BIGINT) FROM per
