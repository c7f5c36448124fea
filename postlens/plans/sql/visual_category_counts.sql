-- Images per category.
SELECT image_category, count(DISTINCT message_id) AS count FROM fct_image_detections
WHERE image_category IS NOT NULL GROUP BY image_category
