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
ranked AS (
    SELECT asin, review_id, text, row_number() OVER (PARTITION BY asin ORDER BY review_id) AS pos
    FROM reviews
    WHERE asin IS NOT NULL AND text IS NOT NULL AND NOT (regexp_replace(text, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')
)
SELECT asin, CAST(count(*) AS INTEGER) AS used, list(text ORDER BY review_id) AS texts
FROM ranked WHERE pos <= 10
GROUP BY asin
