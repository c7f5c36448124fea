-- The visual content report as one nested row.
, cats AS (SELECT image_category AS k, count(DISTINCT message_id) AS c FROM fct_image_detections WHERE image_category IS NOT NULL GROUP BY 1),
classes AS (
  SELECT * FROM (SELECT detected_class AS cls, count(*) AS c,
                        row_number() OVER (ORDER BY count(*) DESC, detected_class) AS rk
                 FROM fct_image_detections WHERE detected_class IS NOT NULL GROUP BY 1) WHERE rk <= 10),
eng AS (SELECT image_category AS k, coalesce(avg(views), 0.0) AS v, coalesce(avg(forwards), 0.0) AS f
        FROM fct_image_detections WHERE image_category IS NOT NULL GROUP BY 1)
SELECT (SELECT count(DISTINCT message_id) FROM fct_image_detections) AS total_images,
       (SELECT CAST(coalesce(sum(num_detections), 0) AS BIGINT) FROM fct_image_detections) AS total_detections,
       (SELECT coalesce(avg(num_detections), 0.0) FROM fct_image_detections) AS avg_detections_per_image,
       (SELECT coalesce(map_from_entries(list({'key': k, 'value': c})), MAP {}) FROM cats) AS image_categories,
       (SELECT coalesce(list({'class': cls, 'count': c} ORDER BY rk), []) FROM classes) AS top_detected_classes,
       (SELECT coalesce(map_from_entries(list({'key': k, 'value': {'avg_views': v, 'avg_forwards': f}})), MAP {}) FROM eng) AS engagement_by_category
