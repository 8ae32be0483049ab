SELECT review_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(concat_ws(' ', coalesce(name, ''), coalesce(categories, ''), coalesce(text, ''))), '<[^>]*>', ' ', 'g'), '\p{N}+', ' ', 'g'), '[^\p{L}_\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]', ' ', 'g'), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g') AS cleaned FROM review_feed
