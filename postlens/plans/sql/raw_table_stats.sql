-- Summary of the raw message table.
SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS unique_channels,
       min(message_date) AS earliest_message, max(message_date) AS latest_message
FROM raw_messages
