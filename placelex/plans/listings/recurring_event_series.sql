WITH titled AS (
    SELECT group_id, event_id, crawled_at,
           trim(regexp_replace(lower(event_name), '[^\p{L}\p{N}]+', ' ', 'g')) AS title
    FROM event_listings
    WHERE group_id IS NOT NULL AND event_id IS NOT NULL AND title <> ''),
dated AS (
    SELECT *, min(crawled_at::DATE) OVER (PARTITION BY group_id, title, event_id) AS first_seen
    FROM titled)
SELECT group_id, title, count(DISTINCT event_id) AS events, count(*) AS listings,
       min(first_seen) AS first_day, max(first_seen) AS last_day,
       (last_day - first_day) / (events - 1) AS days_apart
FROM dated
GROUP BY group_id, title
HAVING events >= 3
