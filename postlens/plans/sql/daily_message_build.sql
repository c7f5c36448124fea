-- The published message fact of the daily build.
SELECT * FROM fct_messages
