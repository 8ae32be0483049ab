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
SELECT review_id, reason IS NULL AS valid, reason FROM (
    SELECT review_id,
           CASE WHEN rating IS NOT NULL AND NOT (rating >= 1 AND rating <= 5 AND rating = floor(rating)) THEN 'bad_rating'
                WHEN num_helpful < 0 THEN 'negative_helpful'
                WHEN asin IS NULL THEN 'no_asin'
                WHEN text IS NULL OR (regexp_replace(text, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '') THEN 'no_text'
           END AS reason
    FROM reviews
)
