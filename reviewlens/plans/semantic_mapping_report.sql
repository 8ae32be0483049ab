WITH reviews AS (
    SELECT review_id, asin FROM review_feed_legacy
    UNION ALL
    SELECT review_id, asin FROM review_feed
),
vectors AS (SELECT review_id, any_value(vector) AS vector FROM review_vectors GROUP BY review_id),
elements AS (
    SELECT meta_category, u.i, avg(CAST(u.x AS DOUBLE)) AS x
    FROM seed_phrases, unnest(embedding) WITH ORDINALITY AS u(x, i)
    WHERE embedding IS NOT NULL
    GROUP BY meta_category, u.i
),
protos AS (
    SELECT e.meta_category, p.phrases, list(e.x ORDER BY e.i) AS prototype
    FROM elements e
    JOIN (SELECT meta_category, count(*) AS phrases FROM seed_phrases WHERE embedding IS NOT NULL GROUP BY meta_category) p
      ON e.meta_category = p.meta_category
    GROUP BY e.meta_category, p.phrases
),
ordered AS (
    SELECT meta_category, prototype,
           list_position(['Portable Electronics', 'Connected Home Electronics', 'Office Supplies',
                          'Pet Products', 'Batteries', 'Kitchen Storage'], meta_category) AS ord
    FROM protos
),
sims AS (
    SELECT v.review_id, o.meta_category, coalesce(o.ord, 7) AS ord,
           list_cosine_similarity(CAST(v.vector AS DOUBLE[]), o.prototype) AS s
    FROM vectors v CROSS JOIN ordered o
    WHERE v.vector IS NOT NULL
),
best AS (
    SELECT review_id, meta_category, s FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY s DESC, ord) AS rn FROM sims WHERE s IS NOT NULL
    ) WHERE rn = 1
),
assigned AS (
    SELECT r.review_id, b.meta_category AS best_category, coalesce(b.s, 0.0) AS similarity,
           CASE WHEN b.s >= 0.25 THEN b.meta_category ELSE 'Unknown' END AS semantic_category
    FROM reviews r LEFT JOIN best b ON r.review_id = b.review_id
)
SELECT semantic_category, count(*) AS reviews, count(*) / (SELECT count(*) FROM assigned) AS share,
       avg(similarity) AS mean_similarity, stddev_samp(similarity) AS std_similarity,
       min(similarity) AS min_similarity, max(similarity) AS max_similarity
FROM assigned
GROUP BY semantic_category
