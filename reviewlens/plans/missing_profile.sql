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
SELECT 'review_id' AS column_name, count(*) AS total, count(*) FILTER (WHERE review_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE review_id IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'asin' AS column_name, count(*) AS total, count(*) FILTER (WHERE asin IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(asin, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE asin IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'name' AS column_name, count(*) AS total, count(*) FILTER (WHERE name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(name, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE name IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'categories' AS column_name, count(*) AS total, count(*) FILTER (WHERE categories IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(categories, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE categories IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'primary_categories' AS column_name, count(*) AS total, count(*) FILTER (WHERE primary_categories IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(primary_categories, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE primary_categories IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'image_urls' AS column_name, count(*) AS total, count(*) FILTER (WHERE image_urls IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(image_urls, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE image_urls IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'rating' AS column_name, count(*) AS total, count(*) FILTER (WHERE rating IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE rating IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'do_recommend' AS column_name, count(*) AS total, count(*) FILTER (WHERE do_recommend IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE do_recommend IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'num_helpful' AS column_name, count(*) AS total, count(*) FILTER (WHERE num_helpful IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE num_helpful IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'text' AS column_name, count(*) AS total, count(*) FILTER (WHERE text IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(text, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE text IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'title' AS column_name, count(*) AS total, count(*) FILTER (WHERE title IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(title, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE title IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'username' AS column_name, count(*) AS total, count(*) FILTER (WHERE username IS NULL) AS nulls, CAST(count(*) FILTER (WHERE (regexp_replace(username, '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', '', 'g') = '')) AS BIGINT) AS blanks, count(*) FILTER (WHERE username IS NULL) / count(*) AS null_share FROM reviews
UNION ALL
SELECT 'review_date' AS column_name, count(*) AS total, count(*) FILTER (WHERE review_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) FILTER (WHERE review_date IS NULL) / count(*) AS null_share FROM reviews
