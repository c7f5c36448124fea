-- Channel name to key.
SELECT channel_key, channel_name FROM dim_channels WHERE channel_name = 'Kestrel Pharma Market'
