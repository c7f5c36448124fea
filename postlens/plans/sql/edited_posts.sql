-- Posts whose text or date changed between fetches.
SELECT id, channel_name, count(*) AS fetches,
       count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS text_versions,
       count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS date_versions
FROM channel_posts GROUP BY id, channel_name
HAVING count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) > 1
