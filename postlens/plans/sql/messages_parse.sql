-- Typed lake records and rejects.
SELECT file_path, CAST(position AS INTEGER) AS position,
       CASE WHEN reason IS NULL THEN message_id END AS message_id,
       CASE WHEN reason IS NULL THEN channel_name END AS channel_name,
       CASE WHEN reason IS NULL THEN message_date END AS message_date,
       CASE WHEN reason IS NULL THEN message_text END AS message_text,
       CASE WHEN reason IS NULL THEN views END AS views,
       CASE WHEN reason IS NULL THEN forwards END AS forwards,
       CASE WHEN reason IS NULL THEN has_media END AS has_media,
       CASE WHEN reason IS NULL THEN image_path END AS image_path, reason
FROM lake_parsed
