WITH reviews AS (
    SELECT review_id, 'legacy' AS layout, CAST(NULL AS VARCHAR) AS source, asin, name, categories,
           CAST(NULL AS VARCHAR) AS primary_categories, CAST(NULL AS VARCHAR) AS image_urls,
           rating, do_recommend, num_helpful, text, title, username, review_date,
           CAST(NULL AS TIMESTAMPTZ) AS date_seen
    FROM review_feed_legacy
    UNION ALL
    SELECT review_id, 'current', source, asin, name, categories, primary_categories, image_urls,
           rating, do_recommend, num_helpful, text, title, username, review_date, date_seen
    FROM review_feed
),
usable AS (
    SELECT asin, review_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(text), '<[^>]*>', ' ', 'g'), '[^\p{L}\p{N}_\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]', ' ', 'g'), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g') AS cleaned,
           row_number() OVER (PARTITION BY asin ORDER BY review_id) AS pos
    FROM reviews
    WHERE asin IS NOT NULL AND text IS NOT NULL AND NOT (regexp_replace(text, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')
),
grams AS (
    SELECT asin, pos <= 3 AS in_summary, g.gram
    FROM usable, unnest(CASE WHEN cleaned = '' THEN []::VARCHAR[] ELSE string_split(cleaned, ' ') END) AS g(gram)
),
per_gram AS (
    SELECT asin, gram, count(*) FILTER (WHERE in_summary) AS sc, count(*) AS rc FROM grams GROUP BY asin, gram
),
per_key AS (
    SELECT asin, sum(least(sc, rc)) AS overlap, sum(sc) AS sn, sum(rc) AS rn FROM per_gram GROUP BY asin
),
keys AS (SELECT DISTINCT asin FROM reviews WHERE asin IS NOT NULL),
pr AS (
    SELECT k.asin,
           CASE WHEN coalesce(sn, 0) = 0 THEN 0.0 ELSE overlap / sn END AS precision,
           CASE WHEN coalesce(rn, 0) = 0 THEN 0.0 ELSE overlap / rn END AS recall
    FROM keys k LEFT JOIN per_key p ON k.asin = p.asin
)
SELECT asin, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
