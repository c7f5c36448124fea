-- Raw detections the detection fact loses, with the reason.
SELECT r.message_id, r.channel_name,
       CASE WHEN c.channel_key IS NULL THEN 'unknown_channel'
            WHEN NOT EXISTS (SELECT 1 FROM fct_messages f WHERE f.message_id = r.message_id AND f.channel_key = c.channel_key) THEN 'no_message'
            ELSE 'no_image' END AS reason
FROM raw_detections r LEFT JOIN dim_channels c ON r.channel_name = c.channel_name
WHERE NOT EXISTS (SELECT 1 FROM fct_messages f WHERE f.message_id = r.message_id AND f.channel_key = c.channel_key AND f.has_image)
