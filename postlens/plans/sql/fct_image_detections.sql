-- The image detection fact.
SELECT * FROM fct_image_detections
