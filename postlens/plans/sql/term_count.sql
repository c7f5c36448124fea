-- Distinct qualifying terms.
SELECT count(DISTINCT t) AS total_found
FROM (SELECT unnest(string_split(lower(message_text), ' ')) AS t FROM fct_named WHERE length(trim(message_text, ' ')) > 0)
WHERE length(t) >= 3 AND NOT regexp_full_match(t, '[0-9]+')
