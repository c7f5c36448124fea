-- Headline numbers of the visual report.
SELECT count(DISTINCT message_id) AS total_images, CAST(coalesce(sum(num_detections), 0) AS BIGINT) AS total_detections,
       coalesce(avg(num_detections), 0.0) AS avg_detections_per_image
FROM fct_image_detections
