-- Posts and views per channel and month number.
SELECT f.channel_name, d.month, count(*) AS message_count, CAST(sum(f.views) AS BIGINT) AS total_views
FROM fct_named f JOIN dim_dates d USING (date_key) GROUP BY 1, 2
