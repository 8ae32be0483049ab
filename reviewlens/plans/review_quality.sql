WITH reviews AS (
    SELECT review_id, asin, text, rating, num_helpful FROM review_feed_legacy
    UNION ALL
    SELECT review_id, asin, text, rating, num_helpful FROM review_feed
),
vectors AS (SELECT review_id, any_value(vector) AS vector FROM review_vectors GROUP BY review_id),
rv AS (SELECT r.review_id, r.asin, r.text, r.rating, r.num_helpful, v.vector FROM reviews r LEFT JOIN vectors v ON r.review_id = v.review_id),
elements AS (
    SELECT asin, u.i, avg(CAST(u.x AS DOUBLE)) AS x
    FROM rv, unnest(vector) WITH ORDINALITY AS u(x, i)
    WHERE asin IS NOT NULL AND vector IS NOT NULL
    GROUP BY asin, u.i
),
centroids AS (SELECT asin, list(x ORDER BY i) AS centroid FROM elements GROUP BY asin),
counts AS (SELECT asin, count(*) AS n FROM rv WHERE asin IS NOT NULL AND vector IS NOT NULL GROUP BY asin),
coh AS (
    SELECT rv.review_id, rv.text, rv.rating, rv.num_helpful,
           CASE WHEN rv.vector IS NULL OR rv.asin IS NULL OR coalesce(k.n, 0) < 2 THEN 0.5
                ELSE coalesce(list_cosine_similarity(CAST(rv.vector AS DOUBLE[]), c.centroid), 0.5) END AS coherence
    FROM rv LEFT JOIN centroids c ON rv.asin = c.asin LEFT JOIN counts k ON rv.asin = k.asin
),
rated AS (SELECT * FROM coh WHERE text IS NOT NULL AND rating IS NOT NULL),
bounds AS (
    SELECT min(length(text)) AS lo, max(length(text)) AS hi, max(coalesce(num_helpful, 0.0)) AS hmax FROM rated
),
scored AS (
    SELECT review_id,
           CASE WHEN b.hi > b.lo THEN (length(text) - b.lo) / (b.hi - b.lo) ELSE 0.0 END AS length_score,
           CASE WHEN b.hmax > 0 THEN coalesce(num_helpful, 0.0) / b.hmax ELSE 0.0 END AS helpful_score,
           coherence
    FROM rated, bounds b
)
SELECT review_id, length_score, helpful_score, coherence,
       0.3 * length_score + 0.4 * helpful_score + 0.3 * coherence AS quality
FROM scored
