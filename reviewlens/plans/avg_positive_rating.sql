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
cleaned AS (
    SELECT review_id, layout, rating, name, categories, text, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(text), '<[^>]*>', ' ', 'g'), '[^\p{L}\p{N}_\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]', ' ', 'g'), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g') AS cleaned FROM reviews
),
toks AS (
    SELECT *, CASE WHEN cleaned = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(cleaned, ' ') END AS t FROM cleaned
),
words AS (SELECT lower(term) AS term, polarity FROM lexicon_terms WHERE kind = 'word'),
intens AS (SELECT lower(term) AS term, multiplier FROM lexicon_terms WHERE kind = 'intensifier'),
negs AS (SELECT lower(term) AS term FROM lexicon_terms WHERE kind = 'negator'),
ex AS (SELECT review_id, t, unnest(generate_series(1, len(t))) AS i FROM toks WHERE t IS NOT NULL),
contrib AS (
    SELECT ex.review_id,
           w.polarity * coalesce(it.multiplier, 1.0)
             * CASE WHEN n1.term IS NOT NULL OR n2.term IS NOT NULL THEN -0.5 ELSE 1.0 END AS c
    FROM ex
    JOIN words w ON ex.t[ex.i] = w.term
    LEFT JOIN intens it ON ex.i > 1 AND ex.t[ex.i - 1] = it.term
    LEFT JOIN negs n1 ON ex.i > 1 AND ex.t[ex.i - 1] = n1.term
    LEFT JOIN negs n2 ON ex.i > 2 AND ex.t[ex.i - 2] = n2.term
),
pagg AS (SELECT review_id, avg(c) AS mean, count(c) AS matches FROM contrib GROUP BY review_id),
pol AS (
    SELECT k.review_id, k.layout, k.rating, k.name, k.categories, k.text,
           CASE WHEN k.cleaned IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, coalesce(a.mean, 0.0))) END AS polarity,
           CAST(coalesce(a.matches, 0) AS INTEGER) AS matches
    FROM toks k LEFT JOIN pagg a ON k.review_id = a.review_id
),
labels AS (
    SELECT *,
           CASE WHEN round(polarity, 9) <= -0.1 THEN 'negative' WHEN round(polarity, 9) >= 0.1 THEN 'positive'
                WHEN polarity IS NOT NULL THEN 'neutral' END AS polarity_label,
           CASE WHEN rating <= 2 THEN 'low' WHEN rating = 3 THEN 'medium' WHEN rating IS NOT NULL THEN 'high' END AS rating_band,
           CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' WHEN rating <= 2 THEN 'negative' END AS rating_sentiment
    FROM pol
)
SELECT name, round_even(avg(rating) FILTER (WHERE polarity_label = 'positive'), 2) AS avg_positive_rating
FROM labels WHERE text IS NOT NULL AND name IS NOT NULL GROUP BY name
