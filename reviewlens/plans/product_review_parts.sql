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
placed AS (
    SELECT asin, review_id, text,
           coalesce(sum(length(text) + 1) OVER (
               PARTITION BY asin ORDER BY review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 10000 AS block
    FROM reviews
    WHERE asin IS NOT NULL AND text IS NOT NULL
),
parts AS (
    SELECT asin, block, min(review_id) AS first_review_id, max(review_id) AS last_review_id, count(*) AS reviews,
           string_agg(text, ' ' ORDER BY review_id) AS text
    FROM placed
    GROUP BY asin, block
)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY block) AS INTEGER) AS part,
       first_review_id, last_review_id, reviews, CAST(length(text) AS BIGINT) AS chars, text
FROM parts
