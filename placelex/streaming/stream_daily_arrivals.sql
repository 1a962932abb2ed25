WITH judged AS (
    SELECT *, crawled_at < max(crawled_at) OVER (ORDER BY row_id) - INTERVAL 48 HOURS AS is_late
    FROM {{keyed_listings}})
SELECT coalesce(city_key, '') AS city, crawled_at::DATE AS day,
       count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM judged
GROUP BY 1, 2
