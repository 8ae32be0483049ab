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
SELECT layout, count(rating) AS count, avg(rating) AS mean,
       CASE WHEN count(rating) >= 2 THEN stddev_samp(rating) END AS stddev, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q75,
       max(rating) AS max
FROM reviews GROUP BY layout
UNION ALL
SELECT 'all', count(rating), avg(rating), CASE WHEN count(rating) >= 2 THEN stddev_samp(rating) END, min(rating),
       quantile_cont(rating, 0.25), quantile_cont(rating, 0.5), quantile_cont(rating, 0.75), max(rating)
FROM reviews
