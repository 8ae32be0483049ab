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
)
SELECT asin, count(*) AS reviews, CAST(length(document) AS BIGINT) AS total_chars, document
FROM (
    SELECT asin, count(*) AS n, string_agg(text, ' ' ORDER BY review_id) AS document
    FROM reviews WHERE asin IS NOT NULL AND text IS NOT NULL GROUP BY asin
) d
JOIN reviews USING (asin)
WHERE text IS NOT NULL
GROUP BY asin, document
