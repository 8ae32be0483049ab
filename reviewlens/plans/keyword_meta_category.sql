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
strings AS (SELECT DISTINCT categories FROM reviews WHERE categories IS NOT NULL)
SELECT s.categories, k.keyword_category, l.meta_category AS mapped_category,
       coalesce(k.keyword_category, l.meta_category, 'Unknown') AS final_category
FROM strings s
LEFT JOIN (
    SELECT categories, meta_category AS keyword_category FROM (
        SELECT s.categories, r.meta_category,
               row_number() OVER (PARTITION BY s.categories ORDER BY r.priority, lower(r.keyword)) AS k
        FROM strings s JOIN keyword_rules r ON contains(lower(s.categories), lower(r.keyword))
    ) WHERE k = 1
) k ON s.categories = k.categories
LEFT JOIN lookup l ON s.categories = l.category
