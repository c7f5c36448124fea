-- Rows per layer.
SELECT 'raw_messages' AS layer, count(*) AS row_count FROM raw_messages
UNION ALL SELECT 'fct_messages', count(*) FROM fct_messages
UNION ALL SELECT 'fct_image_detections', count(*) FROM fct_image_detections
