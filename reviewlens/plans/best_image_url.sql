WITH entries AS (
    SELECT review_id, e.pos, url_decode(regexp_replace(e.entry, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS url
    FROM review_feed, unnest(string_split(coalesce(image_urls, ''), ',')) WITH ORDINALITY AS e(entry, pos)
    WHERE regexp_replace(e.entry, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> ''
),
trusted AS (
    SELECT review_id, arg_min(url, pos) AS url
    FROM entries
    WHERE contains(url, 'media-cdn.example') OR contains(url, 'pics.auctionimg.example')
    GROUP BY review_id
)
SELECT f.review_id, coalesce(t.url, 'https://placeholder.example/no-image.svg') AS image_url
FROM review_feed f LEFT JOIN trusted t ON f.review_id = t.review_id
