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
SELECT s.categories, l.meta_category, s.weight, s.in_legacy, s.in_current, p.primary_categories
FROM (
    SELECT categories, count(*) AS weight, bool_or(layout = 'legacy') AS in_legacy, bool_or(layout = 'current') AS in_current
    FROM reviews WHERE categories IS NOT NULL GROUP BY categories
) s
JOIN lookup l ON s.categories = l.category
LEFT JOIN (
    SELECT categories, primary_categories FROM (
        SELECT categories, primary_categories,
               row_number() OVER (PARTITION BY categories ORDER BY count(*) DESC, primary_categories) AS k
        FROM reviews WHERE layout = 'current' AND categories IS NOT NULL AND primary_categories IS NOT NULL
        GROUP BY categories, primary_categories
    ) WHERE k = 1
) p ON s.categories = p.categories
