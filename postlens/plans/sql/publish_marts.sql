-- Row counts of the published objects.
SELECT 'stg_messages' AS object_name, 'view' AS kind, count(*) AS row_count FROM stg_messages
UNION ALL SELECT 'dim_channels', 'table', count(*) FROM dim_channels
UNION ALL SELECT 'dim_dates', 'table', count(*) FROM dim_dates
UNION ALL SELECT 'fct_messages', 'table', count(*) FROM fct_messages
UNION ALL SELECT 'fct_image_detections', 'table', count(*) FROM fct_image_detections
