-- Every exported post row as a lake record.
, norm AS (
  SELECT *, CASE WHEN date IS NULL THEN NULL
                 WHEN microsecond(date) % 1000000 = 0 THEN strftime(date, '%Y-%m-%dT%H:%M:%S') || '+00:00'
                 ELSE strftime(date, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS date_text
  FROM posts)
SELECT id AS message_id, channel_name, date_text AS message_date, coalesce(text, '') AS message_text, views, forwards,
       media_kind IS NOT NULL AS has_media,
       CASE WHEN post_image THEN 'data/raw/images/' || folder || '/' || CAST(id AS VARCHAR) || '.jpg' END AS image_path,
       {'id': id, 'date': date_text, 'message': text, 'views': views, 'forwards': forwards,
        'media': media_kind IS NOT NULL, 'entities': coalesce(entities, [])} AS _raw
FROM norm
