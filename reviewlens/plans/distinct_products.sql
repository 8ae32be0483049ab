SELECT name, categories, primary_categories, count(*) AS reviews
FROM review_feed
WHERE name IS NOT NULL AND categories IS NOT NULL AND primary_categories IS NOT NULL
GROUP BY name, categories, primary_categories
