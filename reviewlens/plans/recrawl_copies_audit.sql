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
keyed AS (
    SELECT review_id, source, CAST(date_trunc('month', date_seen) AS DATE) AS month,
           min(review_id) OVER (
               PARTITION BY asin, username, rating, do_recommend, review_date,
                            trim(regexp_replace(lower(text), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AS first_id
    FROM reviews
)
SELECT source, month, count(*) AS reviews, count_if(review_id > first_id) AS copies,
       count_if(review_id > first_id) / count(*) AS copy_share
FROM keyed GROUP BY source, month
