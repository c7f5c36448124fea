-- Posts per year, month and channel in calendar order.
SELECT CAST(row_number() OVER (ORDER BY d.year, d.month, f.channel_name) AS INTEGER) AS rank,
       d.year, d.month, f.channel_name, count(*) AS message_count
FROM fct_named f JOIN dim_dates d USING (date_key) GROUP BY d.year, d.month, f.channel_name
