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
months AS (
    SELECT meta_category, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
           count(rating) AS rated, avg(rating) AS mean_rating
    FROM rm WHERE review_date IS NOT NULL GROUP BY ALL
)
SELECT meta_category, month, reviews, rated, mean_rating,
       mean_rating - last_value(mean_rating IGNORE NULLS) OVER (
           PARTITION BY meta_category ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
FROM months
