-- The raw message table.
SELECT * FROM raw_messages
