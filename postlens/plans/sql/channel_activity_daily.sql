-- Daily activity of the default channel over 30 days back from 2025-07-01.
SELECT strftime(d.full_date, '%Y-%m-%d') AS period, count(DISTINCT f.message_id) AS message_count,
       CAST(sum(f.views) AS BIGINT) AS total_views, CAST(sum(f.forwards) AS BIGINT) AS total_forwards,
       avg(f.views) AS avg_views_per_message
FROM fct_named f JOIN dim_dates d USING (date_key)
WHERE f.channel_name = 'Kestrel Pharma Market' AND d.full_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'
GROUP BY 1 ORDER BY 1
