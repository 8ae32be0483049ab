WITH strings AS (
    SELECT DISTINCT categories FROM (
        SELECT categories FROM review_feed_legacy UNION ALL SELECT categories FROM review_feed
    ) WHERE categories IS NOT NULL
),
toks AS (
    SELECT s.categories, t.pos, lower(t.tok) AS tok
    FROM strings s, unnest(regexp_extract_all(s.categories, '[A-Za-z]+')) WITH ORDINALITY AS t(tok, pos)
),
kept AS (
    SELECT k.categories, k.pos, coalesce(l.lemma, k.tok) AS word
    FROM toks k
    LEFT JOIN lemma_forms l ON k.tok = l.form
    WHERE k.tok NOT IN (SELECT lower(word) FROM stop_words)
),
lists AS (
    SELECT s.categories, coalesce(list(k.word ORDER BY k.pos) FILTER (WHERE k.word IS NOT NULL), []::VARCHAR[]) AS tokens
    FROM strings s LEFT JOIN kept k ON s.categories = k.categories
    GROUP BY s.categories
)
SELECT categories, tokens, array_to_string(tokens, ' ') AS normalized FROM lists
