SELECT source, CAST(date_trunc('month', date_seen AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(date_seen) - epoch_us(review_date) > 180 * 86400000000) AS late,
       count(*) FILTER (WHERE date_seen < prev_max) AS out_of_order
FROM (
    SELECT *, max(date_seen) OVER (PARTITION BY source ORDER BY review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM review_feed
)
GROUP BY ALL
