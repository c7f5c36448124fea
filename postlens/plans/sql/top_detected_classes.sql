-- Ten most frequent top classes.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, detected_class) AS INTEGER) AS rank,
         detected_class AS class, count(*) AS count
  FROM fct_image_detections WHERE detected_class IS NOT NULL GROUP BY detected_class) WHERE rank <= 10
