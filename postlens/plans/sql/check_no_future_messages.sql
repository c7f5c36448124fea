-- Staged posts dated after 2025-07-01 00:00:00.
SELECT message_id, channel_name, message_date FROM stg_messages WHERE message_date > TIMESTAMP '2025-07-01 00:00:00'
