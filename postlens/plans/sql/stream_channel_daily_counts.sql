-- Posts and views per channel and day of the newest fetches.
SELECT channel_name, CAST(message_date AS DATE) AS day, count(*) AS posts, CAST(sum(coalesce(views, 0)) AS BIGINT) AS views
FROM export_batch WHERE message_date IS NOT NULL GROUP BY 1, 2
