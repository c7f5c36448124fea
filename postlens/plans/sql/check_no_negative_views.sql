-- Staged posts with negative views.
SELECT message_id, channel_name, views FROM stg_messages WHERE views < 0
