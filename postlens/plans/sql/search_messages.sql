-- Newest posts containing 'vitamin'.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY message_timestamp DESC, channel_name, message_id) AS INTEGER) AS rank,
         message_id, channel_name, message_timestamp, substring(message_text, 1, 500) AS message_text,
         views, forwards, has_image
  FROM fct_named WHERE lower(message_text) LIKE '%vitamin%' ESCAPE '\') WHERE rank <= 20
