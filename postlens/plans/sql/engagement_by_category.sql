-- Mean views and forwards per category.
SELECT image_category, coalesce(avg(views), 0.0) AS avg_views, coalesce(avg(forwards), 0.0) AS avg_forwards
FROM fct_image_detections WHERE image_category IS NOT NULL GROUP BY image_category
