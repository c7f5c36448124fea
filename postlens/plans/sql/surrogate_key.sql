-- Hashed key of every staged message.
SELECT message_id, channel_name, md5(CAST(message_id AS VARCHAR) || '|' || channel_name) AS message_key FROM stg_messages
