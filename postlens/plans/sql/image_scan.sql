-- Image files by extension.
SELECT path, length, timezone('UTC', modification_time) AS modification_time FROM image_files
WHERE lower(regexp_extract(regexp_extract(path, '([^/\\]*)$', 1), '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'bmp', 'gif', 'webp')
