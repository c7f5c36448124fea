-- The raw detection table loaded from the detection CSV rows.
SELECT * FROM raw_detections
