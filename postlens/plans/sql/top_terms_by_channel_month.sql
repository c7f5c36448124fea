-- Top five terms of each channel month.
, occ AS (
  SELECT f.channel_name, d.year, d.month, f.message_id, f.views, t AS term
  FROM (SELECT *, unnest(string_split(lower(message_text), ' ')) AS t FROM fct_named WHERE length(trim(message_text, ' ')) > 0) f
  JOIN dim_dates d USING (date_key)
  WHERE length(t) >= 3 AND NOT regexp_full_match(t, '[0-9]+')),
per AS (
  SELECT channel_name, year, month, term, count(DISTINCT message_id) AS mention_count, CAST(sum(views) AS BIGINT) AS total_views
  FROM occ GROUP BY ALL)
SELECT channel_name, year, month, rank, term, mention_count, total_views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel_name, year, month
                                    ORDER BY mention_count DESC, total_views DESC, term) AS INTEGER) AS rank FROM per)
WHERE rank <= 5
