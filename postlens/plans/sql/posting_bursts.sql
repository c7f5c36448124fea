-- Runs of at least three posts, each at most an hour after the one before.
, marked AS (
  SELECT *, coalesce(message_timestamp - lag(message_timestamp) OVER w > INTERVAL 60 MINUTE, true) AS first
  FROM fct_named WINDOW w AS (PARTITION BY channel_name ORDER BY message_timestamp, message_id)),
numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY channel_name ORDER BY message_timestamp, message_id) AS burst FROM marked)
SELECT channel_name, min(message_timestamp) AS started_at, max(message_timestamp) AS ended_at, count(*) AS posts,
       count(DISTINCT message_text) AS distinct_texts, CAST(sum(views) AS BIGINT) AS total_views
FROM numbered GROUP BY channel_name, burst HAVING count(*) >= 3
