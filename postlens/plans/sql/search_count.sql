-- Posts containing 'vitamin'.
SELECT count(*) AS total_count FROM fct_named WHERE lower(message_text) LIKE '%vitamin%' ESCAPE '\'
