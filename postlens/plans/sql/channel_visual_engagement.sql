-- Per channel and category: images and mean views and forwards.
SELECT channel_name, image_category, count(DISTINCT message_id) AS images, avg(views) AS avg_views,
       avg(forwards) AS avg_forwards
FROM det_named WHERE image_category IS NOT NULL GROUP BY 1, 2
