-- Channel and class pairs among detections scored 0.7 or more.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, channel_name, detected_class NULLS LAST) AS INTEGER) AS rank,
         channel_name, detected_class, count(*) AS detection_count, avg(CAST(confidence_score AS DOUBLE)) AS avg_confidence,
         avg(views) AS avg_views
  FROM det_named WHERE confidence_score >= 0.7 GROUP BY channel_name, detected_class) WHERE rank <= 20
