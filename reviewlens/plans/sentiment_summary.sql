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
SELECT layout, count(*) AS total, count(s) AS valid, count(s) / count(*) AS coverage,
       count(*) FILTER (WHERE s > 0.1) AS positive, count(*) FILTER (WHERE s < -0.1) AS negative,
       count(*) FILTER (WHERE s >= -0.1 AND s <= 0.1) AS neutral, avg(s) AS mean_score
FROM (SELECT layout, (rating - 3) / 2 AS s FROM reviews) GROUP BY layout
UNION ALL
SELECT 'all', count(*), count(s), count(s) / count(*), count(*) FILTER (WHERE s > 0.1),
       count(*) FILTER (WHERE s < -0.1), count(*) FILTER (WHERE s >= -0.1 AND s <= 0.1), avg(s)
FROM (SELECT (rating - 3) / 2 AS s FROM reviews)
