-- Channels linked by shared post texts, grouped by connected component.
, shared AS (SELECT DISTINCT message_text, channel_name FROM stg_messages WHERE length(trim(message_text, ' ')) >= 40),
links AS (
  SELECT DISTINCT a.channel_name AS a, b.channel_name AS b FROM shared a JOIN shared b USING (message_text)
  WHERE a.channel_name <> b.channel_name),
reach AS (
  SELECT a AS v, b AS r FROM links
  UNION
  SELECT reach.v, links.b FROM reach JOIN links ON reach.r = links.a),
grp AS (SELECT v, least(v, min(r)) AS group_id FROM reach GROUP BY v)
SELECT v AS channel_name, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS INTEGER) AS group_size FROM grp
