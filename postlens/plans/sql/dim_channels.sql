-- The channel dimension.
SELECT * FROM dim_channels
