-- The message fact.
SELECT * FROM fct_messages
