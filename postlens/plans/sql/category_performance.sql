-- Count and means per category, null included.
SELECT CAST(row_number() OVER (ORDER BY avg(views) DESC NULLS LAST, image_category NULLS LAST) AS INTEGER) AS rank,
       image_category, count(*) AS image_count, avg(views) AS avg_views, avg(forwards) AS avg_forwards,
       avg(CAST(confidence_score AS DOUBLE)) AS avg_confidence
FROM fct_image_detections GROUP BY image_category
