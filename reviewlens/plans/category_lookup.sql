WITH lookup AS (
    SELECT m.category, m.meta_category
    FROM category_map m
    JOIN (
        SELECT category, max(position) AS position
        FROM category_map
        WHERE meta_category IS NOT NULL AND trim(meta_category) <> ''
        GROUP BY category
    ) last_row ON m.category = last_row.category AND m.position = last_row.position
)
SELECT l.category, l.meta_category, c.label_rows, c.conflicting
FROM lookup l JOIN (
    SELECT category, count(*) AS label_rows, count(DISTINCT meta_category) > 1 AS conflicting
    FROM category_map WHERE meta_category IS NOT NULL AND trim(meta_category) <> '' GROUP BY category
) c ON l.category = c.category
