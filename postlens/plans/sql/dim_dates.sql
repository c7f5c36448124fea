-- The calendar dimension.
SELECT * FROM dim_dates
