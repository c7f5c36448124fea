-- Staging rows of the raw message table.
SELECT * FROM stg_messages
