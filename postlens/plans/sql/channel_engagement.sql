-- Views and forwards per channel.
SELECT CAST(row_number() OVER (ORDER BY sum(views) DESC, channel_name) AS INTEGER) AS rank, channel_name,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(forwards) AS BIGINT) AS total_forwards,
       avg(views) AS avg_views_per_message
FROM fct_named GROUP BY channel_name
