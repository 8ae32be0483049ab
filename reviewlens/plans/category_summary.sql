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
firsts AS (
    SELECT asin, min(review_id) AS first_id FROM rm WHERE asin IS NOT NULL GROUP BY asin
),
agg AS (
    SELECT asin, count(*) AS n, avg(rating) AS r,
           avg(CASE WHEN do_recommend THEN 1.0 WHEN NOT do_recommend THEN 0.0 END) AS rr,
           avg(coalesce(num_helpful, 0.0)) AS h
    FROM rm WHERE asin IS NOT NULL GROUP BY asin
),
prod AS (
    SELECT a.*, f.name AS product_name, f.meta_category AS category,
           coalesce(f.meta_category IN ('Pet Products', 'Kitchen Storage'), false) AS low
    FROM agg a JOIN firsts x ON a.asin = x.asin JOIN rm f ON f.review_id = x.first_id
    WHERE f.name IS NOT NULL
),
scores AS (
    SELECT asin, product_name, category, n AS review_count,
           CASE WHEN low THEN coalesce(r, 3.0) ELSE r END AS avg_rating,
           CASE WHEN low THEN (coalesce(r, 3.0) - 3) / 2 ELSE (r - 3) / 2 END AS avg_sentiment,
           rr AS recommend_ratio,
           h AS helpfulness,
           CASE WHEN low THEN (coalesce(r, 3.0) - 1) / 4 + least(n / 10.0, 0.1)
                ELSE (0.4 * (r - 1) / 4 + 0.3 * ((r - 3) / 2 + 1) / 2 + 0.2 * rr + 0.1 * least(h / 10, 1.0))
                     * CASE WHEN n < 5 THEN 0.8 WHEN n < 10 THEN 0.9 ELSE 1.0 END
           END AS composite_score,
           CASE WHEN low THEN 'simplified_rating_based' ELSE 'full_model_based' END AS scoring_method
    FROM prod
)
SELECT category, count(*) AS products, avg(composite_score) AS avg_score, avg(avg_rating) AS avg_rating,
       avg(avg_sentiment) AS avg_sentiment, sum(review_count) AS total_reviews, min(scoring_method) AS scoring_method,
       coalesce(category IN ('Pet Products', 'Kitchen Storage'), false) AS is_low_data
FROM scores GROUP BY category
