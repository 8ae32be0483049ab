WITH reviews AS (
    SELECT review_id, categories FROM review_feed_legacy
    UNION ALL
    SELECT review_id, categories FROM review_feed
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
unmapped AS (
    SELECT categories, count(*) AS reviews
    FROM reviews
    WHERE categories IS NOT NULL AND categories NOT IN (SELECT category FROM lookup)
    GROUP BY categories
),
keywords AS (
    SELECT categories, meta_category AS keyword_category FROM (
        SELECT u.categories, r.meta_category,
               row_number() OVER (PARTITION BY u.categories ORDER BY r.priority, lower(r.keyword)) AS k
        FROM unmapped u JOIN keyword_rules r ON contains(lower(u.categories), lower(r.keyword))
    ) WHERE k = 1
),
votes AS (
    SELECT r.categories, b.meta_category, count(*) AS n, any_value(coalesce(o.ord, 7)) AS ord
    FROM reviews r JOIN best b ON r.review_id = b.review_id JOIN ordered o ON b.meta_category = o.meta_category
    WHERE b.s >= 0.25
    GROUP BY r.categories, b.meta_category
),
elected AS (
    SELECT categories, meta_category AS text_category, n, sum(n) OVER (PARTITION BY categories) AS voters,
           row_number() OVER (PARTITION BY categories ORDER BY n DESC, ord) AS place
    FROM votes
)
SELECT u.categories, u.reviews, k.keyword_category, CAST(coalesce(e.voters, 0) AS BIGINT) AS voters, e.text_category,
       e.n / e.voters AS text_share, coalesce(k.keyword_category = e.text_category, false) AS agree
FROM unmapped u
LEFT JOIN keywords k ON u.categories = k.categories
LEFT JOIN elected e ON u.categories = e.categories AND e.place = 1
