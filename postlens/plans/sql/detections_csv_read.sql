-- Cleaned detection CSV rows.
SELECT source_file, line_no, message_id, channel_name, image_path, detected_class, confidence_score,
       image_category, num_detections FROM csv_read
