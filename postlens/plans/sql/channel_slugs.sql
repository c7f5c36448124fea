-- Folder of every channel name.
, names AS (SELECT channel_name FROM channel_posts UNION SELECT channel_name FROM channel_list)
SELECT channel_name,
       regexp_replace(translate(channel_name, '<>:"/\|?*', '_________'),
         '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g') AS folder
FROM names WHERE channel_name IS NOT NULL
