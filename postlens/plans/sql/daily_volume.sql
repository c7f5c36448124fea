-- Posts per day from 2025-06-01 on.
SELECT d.full_date, count(*) AS message_count FROM fct_named f JOIN dim_dates d USING (date_key)
WHERE d.full_date >= DATE '2025-06-01' GROUP BY 1 ORDER BY 1
