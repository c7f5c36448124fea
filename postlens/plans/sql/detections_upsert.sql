-- The raw detection table.
SELECT * FROM raw_detections
