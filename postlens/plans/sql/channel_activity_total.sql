-- Distinct posts of the default channel in the activity range.
SELECT count(DISTINCT f.message_id) AS total_messages
FROM fct_named f WHERE f.channel_name = 'Kestrel Pharma Market'
  AND f.date_key IN (SELECT date_key FROM dim_dates WHERE full_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01')
