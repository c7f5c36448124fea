-- Posts with and without images per channel.
SELECT channel_name, count(*) FILTER (WHERE has_image) AS messages_with_images,
       count(*) FILTER (WHERE NOT has_image) AS messages_without_images, count(*) AS total_messages
FROM fct_named GROUP BY channel_name
