-- Channel-days far above the channel's previous 28 days.
, daily AS (
  SELECT f.channel_name, d.full_date, count(*) AS message_count FROM fct_named f JOIN dim_dates d USING (date_key) GROUP BY 1, 2),
firsts AS (SELECT channel_name, min(full_date) AS first_day FROM daily GROUP BY 1),
base AS (
  SELECT a.channel_name, a.full_date, a.message_count,
         coalesce(sum(b.message_count), 0) / 28.0 AS baseline_mean,
         coalesce(sum(b.message_count * b.message_count), 0) / 28.0 AS m2
  FROM daily a LEFT JOIN daily b ON a.channel_name = b.channel_name
       AND b.full_date BETWEEN a.full_date - 28 AND a.full_date - 1
  GROUP BY 1, 2, 3)
SELECT b.channel_name, b.full_date, b.message_count, b.baseline_mean,
       sqrt(greatest(b.m2 - b.baseline_mean * b.baseline_mean, 0.0)) AS baseline_std
FROM base b JOIN firsts f USING (channel_name)
WHERE b.full_date - f.first_day >= 28 AND b.message_count >= 5
  AND b.message_count > b.baseline_mean + 3 * sqrt(greatest(b.m2 - b.baseline_mean * b.baseline_mean, 0.0))
