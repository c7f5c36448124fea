-- The message and detection warehouse in DuckDB SQL, as common table expressions
-- over the input tables.  Query files append their final SELECT after it.
-- Times are turned into UTC timestamps without zone, so nothing depends on the
-- session time zone.
WITH RECURSIVE
lake_json AS (
  SELECT file_path, timezone('UTC', written_at) AS written_at, body
  FROM lake_files
  WHERE suffix(file_path, '.json')
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
lake_elements AS (
  SELECT file_path, written_at,
         unnest(generate_series(0, json_array_length(body)::BIGINT - 1)) AS position,
         unnest(json_extract(body, '$[*]')) AS e
  FROM lake_json
),
lake_fields AS (
  SELECT file_path, written_at, position, e,
         json_type(e, '$.message_id') AS t_id, json_extract_string(e, '$.message_id') AS s_id,
         json_extract_string(e, '$.channel_name') AS chan,
         json_type(e, '$.views') AS t_v, json_extract_string(e, '$.views') AS s_v,
         json_type(e, '$.forwards') AS t_f, json_extract_string(e, '$.forwards') AS s_f,
         json_extract_string(e, '$.message_date') AS s_date
  FROM lake_elements
),
lake_typed AS (
  SELECT file_path, written_at, position, e,
         CASE WHEN t_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_id AS BIGINT)
              WHEN t_id = 'VARCHAR' AND regexp_full_match(s_id, '[0-9]+') THEN TRY_CAST(s_id AS BIGINT) END AS message_id,
         chan AS channel_name,
         CASE WHEN t_v IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_v AS INTEGER)
              WHEN t_v = 'VARCHAR' AND regexp_full_match(s_v, '[0-9]+') THEN TRY_CAST(s_v AS INTEGER) END AS views,
         CASE WHEN t_f IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_f AS INTEGER)
              WHEN t_f = 'VARCHAR' AND regexp_full_match(s_f, '[0-9]+') THEN TRY_CAST(s_f AS INTEGER) END AS forwards,
         t_v IS NOT NULL AND t_v <> 'NULL' AS has_v, t_f IS NOT NULL AND t_f <> 'NULL' AS has_f,
         CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s_date || ' 00:00:00+00:00' AS TIMESTAMPTZ)
              WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
                THEN TRY_CAST(s_date AS TIMESTAMPTZ)
              WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
                THEN TRY_CAST(s_date || '+00:00' AS TIMESTAMPTZ) END AS message_date_tz,
         coalesce(json_extract_string(e, '$.message_text'), '') AS message_text,
         coalesce(TRY_CAST(json_extract_string(e, '$.has_media') AS BOOLEAN), false) AS has_media,
         json_extract_string(e, '$.image_path') AS image_path
  FROM lake_fields
),
lake_parsed AS (
  SELECT file_path, written_at, position, message_id, channel_name,
         timezone('UTC', message_date_tz) AS message_date, message_text, views, forwards, has_media,
         image_path,
         CASE WHEN message_id IS NULL OR channel_name IS NULL THEN 'null_key'
              WHEN length(channel_name) > 255 THEN 'bad_channel'
              WHEN (has_v AND views IS NULL) OR (has_f AND forwards IS NULL) THEN 'bad_number' END AS reason
  FROM lake_typed
),
lake_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id, channel_name
                                 ORDER BY written_at DESC, file_path DESC, position DESC) AS rn
    FROM lake_parsed WHERE reason IS NULL) WHERE rn = 1
),
posts AS (
  SELECT id, channel_name, timezone('UTC', date) AS date, text, views, forwards, media_kind, mime_type,
         entities, timezone('UTC', fetched_at) AS fetched_at,
         regexp_replace(translate(channel_name, '<>:"/\|?*', '_________'),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS folder,
         coalesce(media_kind = 'photo' OR (media_kind = 'document' AND starts_with(mime_type, 'image/')), false) AS post_image
  FROM channel_posts
),
export_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, channel_name
             ORDER BY fetched_at DESC NULLS LAST, views DESC NULLS LAST, forwards DESC NULLS LAST,
                      text DESC NULLS LAST, date DESC NULLS LAST,
                      media_kind IS NOT NULL DESC, post_image DESC) AS rn
    FROM posts) WHERE rn = 1
),
export_batch AS (
  SELECT id AS message_id, channel_name, date AS message_date, coalesce(text, '') AS message_text,
         views, forwards, media_kind IS NOT NULL AS has_media,
         CASE WHEN post_image THEN 'data/raw/images/' || folder || '/' || CAST(id AS VARCHAR) || '.jpg' END AS image_path,
         TIMESTAMP '2025-07-01 00:00:00' AS loaded_at
  FROM export_latest
),
raw_messages AS (
  SELECT * FROM export_batch
  UNION ALL
  SELECT c.message_id, c.channel_name, c.message_date, c.message_text, c.views, c.forwards, c.has_media,
         c.image_path, c.written_at AS loaded_at
  FROM lake_current c ANTI JOIN export_batch b USING (message_id, channel_name)
),
stg_messages AS (
  SELECT message_id, channel_name, message_date, loaded_at, coalesce(message_text, '') AS message_text,
         coalesce(views, 0) AS views, coalesce(forwards, 0) AS forwards, coalesce(has_media, false) AS has_media,
         image_path, CAST(length(coalesce(message_text, '')) AS INTEGER) AS message_length,
         coalesce(length(trim(image_path, ' ')) > 0, false) AS has_image
  FROM raw_messages
  WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date IS NOT NULL
),
dim_channels AS (
  SELECT md5(channel_name) AS channel_key, channel_name,
         min(CAST(message_date AS DATE)) AS first_message_date, max(CAST(message_date AS DATE)) AS last_message_date,
         count(*) AS total_messages
  FROM stg_messages GROUP BY channel_name
),
dim_dates AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         CAST(week(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
fct_named AS (
  SELECT s.message_id, c.channel_key, d.date_key, s.message_date AS message_timestamp, s.message_text,
         s.message_length, s.views, s.forwards, s.has_media, s.has_image, s.image_path, s.channel_name
  FROM stg_messages s
  JOIN dim_channels c ON s.channel_name = c.channel_name
  JOIN dim_dates d ON CAST(s.message_date AS DATE) = d.full_date
),
fct_messages AS (
  SELECT * EXCLUDE (channel_name) FROM fct_named
),
csv_clean AS (
  SELECT source_file, line_no,
    regexp_replace(message_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_id,
    regexp_replace(channel_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_chan,
    regexp_replace(image_path, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_path,
    regexp_replace(detected_class, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_class,
    regexp_replace(confidence_score, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_score,
    regexp_replace(image_category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_cat,
    regexp_replace(num_detections, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_num
  FROM detection_csv
),
csv_typed AS (
  SELECT source_file, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN regexp_full_match(s_id, '[+-]?[0-9]+') THEN TRY_CAST(s_id AS BIGINT) END AS message_id,
         nullif(s_chan, '') AS channel_name, nullif(s_path, '') AS image_path, nullif(s_class, '') AS detected_class,
         CASE WHEN regexp_full_match(s_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s_score AS DOUBLE) END AS confidence_score,
         nullif(s_cat, '') AS image_category,
         CASE WHEN regexp_full_match(s_num, '[+-]?[0-9]+') THEN TRY_CAST(s_num AS INTEGER) END AS num_detections,
         CASE WHEN regexp_full_match(s_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN s_score END AS score_text
  FROM csv_clean
),
csv_read AS (
  SELECT * FROM csv_typed WHERE message_id IS NOT NULL AND message_id <> 0 AND channel_name IS NOT NULL
),
raw_detections AS (
  SELECT message_id, channel_name, image_path, detected_class,
         CASE WHEN abs(round(TRY_CAST(score_text AS DECIMAL(38, 18)), 4)) < 10
              THEN CAST(round(TRY_CAST(score_text AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4)) END AS confidence_score,
         image_category, num_detections, TIMESTAMP '2025-07-01 00:00:00' AS loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id, channel_name ORDER BY source_file DESC, line_no DESC) AS rn
        FROM csv_read) WHERE rn = 1
),
fct_image_detections AS (
  SELECT r.message_id, f.channel_key, f.date_key, r.detected_class, r.confidence_score, r.image_category,
         r.num_detections, f.views, f.forwards, r.image_path, f.has_image
  FROM raw_detections r
  JOIN dim_channels c ON r.channel_name = c.channel_name
  JOIN fct_messages f ON f.message_id = r.message_id AND f.channel_key = c.channel_key AND f.has_image
),
det_named AS (
  SELECT d.*, c.channel_name FROM fct_image_detections d JOIN dim_channels c USING (channel_key)
)
