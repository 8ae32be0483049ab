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
)
SELECT categories, count(*) AS reviews, count(DISTINCT asin) AS products
FROM reviews
WHERE categories IS NOT NULL AND categories NOT IN (SELECT category FROM lookup)
GROUP BY categories
