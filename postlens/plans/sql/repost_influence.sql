-- Influence passed from copiers to first posters, summed over 200 steps and scaled to 1.
, posted AS (
  SELECT trim(message_text, ' ') AS t, channel_name, min(message_date) AS since FROM stg_messages
  WHERE length(trim(message_text, ' ')) >= 40 GROUP BY ALL),
sources AS (SELECT t, channel_name AS source FROM posted QUALIFY row_number() OVER (PARTITION BY t ORDER BY since, channel_name) = 1),
copies AS (
  SELECT channel_name AS copier, source, count(*) AS texts FROM posted JOIN sources USING (t)
  WHERE channel_name <> source GROUP BY ALL),
channels AS (SELECT copier AS channel_name FROM copies UNION SELECT source FROM copies),
shares AS (SELECT copier, source, 0.85::DOUBLE * texts / sum(texts) OVER (PARTITION BY copier) AS share FROM copies),
steps AS (
  WITH RECURSIVE passed AS (
    SELECT channel_name, 1.0::DOUBLE AS score, 0 AS step FROM channels
    UNION ALL
    SELECT source, sum(share * score), step + 1 FROM passed JOIN shares ON copier = channel_name
    WHERE step < 200 GROUP BY source, step)
  SELECT channel_name, sum(score) AS score FROM passed GROUP BY channel_name)
SELECT channel_name,
  CAST(coalesce((SELECT sum(texts) FROM copies WHERE copier = channel_name), 0) AS BIGINT) AS texts_copied,
  CAST(coalesce((SELECT sum(texts) FROM copies WHERE source = channel_name), 0) AS BIGINT) AS copies_by_others,
  score / sum(score) OVER () AS influence
FROM steps
