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
lookup AS (
    SELECT m.category, m.meta_category
    FROM category_map m
    JOIN (
        SELECT category, max(position) AS position
        FROM category_map
        WHERE meta_category IS NOT NULL AND trim(meta_category) <> ''
        GROUP BY category
    ) last_row ON m.category = last_row.category AND m.position = last_row.position
),
rm AS (
    SELECT r.*, coalesce(l.meta_category, 'Unknown') AS meta_category
    FROM reviews r LEFT JOIN lookup l ON r.categories = l.category
),
vectors AS (SELECT review_id, any_value(vector) AS vector FROM review_vectors GROUP BY review_id)
SELECT rm.review_id, layout, source, asin, name, categories, primary_categories, image_urls, rating,
       do_recommend, num_helpful, text, title, username, review_date, date_seen, meta_category,
       regexp_replace(regexp_replace(text, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g') AS cleaned_text,
       v.vector
FROM rm LEFT JOIN vectors v ON rm.review_id = v.review_id
