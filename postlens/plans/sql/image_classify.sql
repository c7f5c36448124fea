-- Category and score per image from its latest detector run.
, runs AS (
  SELECT image_path, boxes FROM (
    SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY run_at DESC, model_name DESC) AS rn FROM detector_boxes)
  WHERE rn = 1),
kept AS (SELECT image_path, coalesce(list_filter(boxes, lambda b: b.confidence >= 0.25), []) AS k FROM runs),
flags AS (
  SELECT image_path, k,
         coalesce(list_bool_or(list_transform(k, lambda b: coalesce(b.class_id = 0, false))), false) AS person,
         coalesce(list_bool_or(list_transform(k, lambda b: coalesce(b.class_id IN (39, 41) OR b.class_id BETWEEN 46 AND 79, false))), false) AS product
  FROM kept)
SELECT image_path,
       CASE WHEN person AND product THEN 'promotional' WHEN product THEN 'product_display'
            WHEN person THEN 'lifestyle' ELSE 'other' END AS image_category,
       coalesce(list_max(list_transform(k, lambda b: b.confidence)), 0.0) AS score
FROM flags
