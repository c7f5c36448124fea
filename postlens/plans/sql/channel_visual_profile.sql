-- Visual profile per channel.
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT message_id) DESC, channel_name) AS INTEGER) AS rank,
       channel_name, count(DISTINCT message_id) AS images_analyzed, avg(num_detections) AS avg_detections_per_image,
       count(*) FILTER (WHERE image_category = 'promotional') AS promotional_count,
       count(*) FILTER (WHERE image_category = 'product_display') AS product_display_count,
       count(*) FILTER (WHERE image_category = 'lifestyle') AS lifestyle_count
FROM det_named GROUP BY channel_name
