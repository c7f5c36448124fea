-- What each day's run changed: a post against its copy of the run before, or against the lake.
, copies AS (
  SELECT CAST(fetched_at AS DATE) AS run_date, id AS message_id, channel_name,
         {'d': date, 't': coalesce(text, ''), 'v': views, 'w': forwards, 'm': media_kind IS NOT NULL,
          'p': CASE WHEN post_image THEN 'data/raw/images/' || folder || '/' || CAST(id AS VARCHAR) || '.jpg' END} AS said
  FROM posts
  QUALIFY row_number() OVER (PARTITION BY id, channel_name, CAST(fetched_at AS DATE)
    ORDER BY fetched_at DESC, views DESC NULLS LAST, forwards DESC NULLS LAST, text DESC NULLS LAST, date DESC NULLS LAST,
             media_kind IS NOT NULL DESC, post_image DESC) = 1
  UNION ALL
  SELECT DATE '0001-01-01', message_id, channel_name,
         {'d': message_date, 't': message_text, 'v': views, 'w': forwards, 'm': has_media, 'p': image_path} FROM lake_current),
compared AS (
  SELECT *, lag(said) OVER w AS before, row_number() OVER w = 1 AS is_new FROM copies
  WINDOW w AS (PARTITION BY message_id, channel_name ORDER BY run_date)),
runs AS (
  SELECT run_date, count(*) AS batch_posts, count(*) FILTER (is_new) AS new_posts,
         count(*) FILTER (NOT is_new AND said IS DISTINCT FROM before) AS changed_posts,
         count(*) FILTER (NOT is_new AND said IS NOT DISTINCT FROM before) AS unchanged_posts
  FROM compared GROUP BY run_date),
totals AS (SELECT *, CAST(sum(new_posts) OVER (ORDER BY run_date) AS BIGINT) AS total_posts FROM runs)
SELECT * FROM totals WHERE run_date > DATE '0001-01-01'
