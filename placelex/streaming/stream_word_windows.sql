WITH counts AS (
    SELECT crawled_at::DATE - back::INT AS window_start, word, count(DISTINCT row_id) AS n
    FROM (SELECT row_id, crawled_at, unnest(range(7)) AS back FROM event_listings)
    JOIN {{listing_keywords}} USING (row_id)
    WHERE field = 'event_name'
    GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)::INT AS rank,
       word, n
FROM counts
QUALIFY rank <= 6
