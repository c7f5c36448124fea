-- Views per channel and week against the week right before.
, weekly AS (
  SELECT channel_name, CAST(date_trunc('week', full_date) AS DATE) AS week, CAST(sum(views) AS BIGINT) AS v
  FROM fct_named JOIN dim_dates USING (date_key) GROUP BY ALL)
SELECT a.channel_name, strftime(a.week, '%Y-%m-%d') AS period, a.v AS total_views, b.v AS previous_views, a.v - b.v AS change,
       CASE WHEN b.v > 0 THEN (a.v - b.v) / CAST(b.v AS DOUBLE) END AS change_ratio
FROM weekly a LEFT JOIN weekly b ON a.channel_name = b.channel_name AND b.week = a.week - 7
