WITH elements AS (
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
)
SELECT meta_category, phrases, prototype FROM protos
