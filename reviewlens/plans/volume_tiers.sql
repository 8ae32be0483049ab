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
SELECT asin, count(*) AS review_count,
       CASE WHEN count(*) < 5 THEN 0.7 WHEN count(*) < 10 THEN 0.85 WHEN count(*) < 50 THEN 1.0
            WHEN count(*) < 100 THEN 1.05 ELSE 1.1 END AS volume_factor
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
