-- The ten most mentioned terms.
, occ AS (
  SELECT message_id, channel_name, views, forwards, t AS term
  FROM (SELECT *, unnest(string_split(lower(message_text), ' ')) AS t FROM fct_named
        WHERE length(trim(message_text, ' ')) > 0)
  WHERE length(t) >= 3 AND NOT regexp_full_match(t, '[0-9]+')
),
per_term AS (
  SELECT term, count(DISTINCT message_id) AS mention_count, CAST(sum(views) AS BIGINT) AS total_views,
         CAST(sum(forwards) AS BIGINT) AS total_forwards, list_sort(list(DISTINCT channel_name)) AS channels
  FROM occ GROUP BY term HAVING count(DISTINCT message_id) >= 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mention_count DESC, total_views DESC, term) AS INTEGER) AS rank,
         term, mention_count, total_views, total_forwards, channels
  FROM per_term) WHERE rank <= 10
