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
rm_after AS (SELECT * FROM rm),
rm_before AS (SELECT * FROM rm WHERE source IS DISTINCT FROM 'crawl_2019_05'),
firsts_after AS (
    SELECT asin, min(review_id) AS first_id FROM rm_after WHERE asin IS NOT NULL GROUP BY asin
),
agg_after AS (
    SELECT asin, count(*) AS n, avg(rating) AS r,
           avg(CASE WHEN do_recommend THEN 1.0 WHEN NOT do_recommend THEN 0.0 END) AS rr,
           avg(coalesce(num_helpful, 0.0)) AS h
    FROM rm_after WHERE asin IS NOT NULL GROUP BY asin
),
prod_after AS (
    SELECT a.*, f.name AS product_name, f.meta_category AS category,
           coalesce(f.meta_category IN ('Pet Products', 'Kitchen Storage'), false) AS low
    FROM agg_after a JOIN firsts_after x ON a.asin = x.asin JOIN rm_after f ON f.review_id = x.first_id
    WHERE f.name IS NOT NULL
),
scores_after AS (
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
    FROM prod_after
),
ranked_after AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(composite_score, 10) DESC NULLS LAST, asin) AS rank
    FROM scores_after
),
firsts_before AS (
    SELECT asin, min(review_id) AS first_id FROM rm_before WHERE asin IS NOT NULL GROUP BY asin
),
agg_before AS (
    SELECT asin, count(*) AS n, avg(rating) AS r,
           avg(CASE WHEN do_recommend THEN 1.0 WHEN NOT do_recommend THEN 0.0 END) AS rr,
           avg(coalesce(num_helpful, 0.0)) AS h
    FROM rm_before WHERE asin IS NOT NULL GROUP BY asin
),
prod_before AS (
    SELECT a.*, f.name AS product_name, f.meta_category AS category,
           coalesce(f.meta_category IN ('Pet Products', 'Kitchen Storage'), false) AS low
    FROM agg_before a JOIN firsts_before x ON a.asin = x.asin JOIN rm_before f ON f.review_id = x.first_id
    WHERE f.name IS NOT NULL
),
scores_before AS (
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
    FROM prod_before
),
ranked_before AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(composite_score, 10) DESC NULLS LAST, asin) AS rank
    FROM scores_before
),
listed AS (
    SELECT category, asin FROM ranked_after WHERE rank <= 3
    UNION
    SELECT category, asin FROM ranked_before WHERE rank <= 3
),
places AS (
    SELECT l.category, l.asin, coalesce(n.product_name, b.product_name) AS product_name,
           CAST(CASE WHEN b.rank <= 3 THEN b.rank END AS INTEGER) AS rank_before,
           CAST(CASE WHEN a.rank <= 3 THEN a.rank END AS INTEGER) AS rank_after,
           b.composite_score AS score_before, a.composite_score AS score_after
    FROM listed l
    LEFT JOIN ranked_before b ON b.category = l.category AND b.asin = l.asin
    LEFT JOIN ranked_after a ON a.category = l.category AND a.asin = l.asin
    LEFT JOIN scores_after n ON n.asin = l.asin
)
SELECT *, CASE WHEN rank_before IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
               WHEN rank_after < rank_before THEN 'up' WHEN rank_after > rank_before THEN 'down' ELSE 'same' END AS change
FROM places
