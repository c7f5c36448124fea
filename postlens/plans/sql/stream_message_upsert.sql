-- The export's newest fetch per post, typed as raw rows.
SELECT message_id, channel_name, message_date, message_text, views, forwards, has_media, image_path FROM export_batch
