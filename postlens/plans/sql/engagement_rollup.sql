-- Engagement by channel, month and image category with every subtotal.
, labelled AS (
  SELECT f.channel_name, strftime(d.full_date, '%Y-%m') AS month, coalesce(i.image_category, 'none') AS image_category, d.full_date, f.views, f.forwards
  FROM fct_named f JOIN dim_dates d USING (date_key)
  LEFT JOIN fct_image_detections i ON i.message_id = f.message_id AND i.channel_key = f.channel_key)
SELECT channel_name, month, image_category, count(*) AS message_count, count(DISTINCT full_date) AS active_days,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards, avg(views) AS avg_views
FROM labelled GROUP BY CUBE (channel_name, month, image_category) HAVING count(*) > 0
