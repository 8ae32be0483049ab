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
SELECT review_id, coalesce(rating, 0.0) AS rating, coalesce(num_helpful, 0.0) AS num_helpful,
       CAST(CASE WHEN do_recommend THEN 1 ELSE 0 END AS INTEGER) AS do_recommend_num,
       coalesce(name, '') AS name, coalesce(categories, '') AS categories, coalesce(text, '') AS text,
       coalesce(title, '') AS title, coalesce(username, '') AS username, coalesce(image_urls, '') AS image_urls
FROM reviews
