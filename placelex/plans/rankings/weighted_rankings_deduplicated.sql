WITH kept AS (
    SELECT row_id FROM event_listings
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id ORDER BY crawled_at DESC, row_id DESC) = 1),
weights AS (
    SELECT city, word, sum(weight) FILTER (row_id IN (FROM kept)) AS once, sum(weight) AS weight_all
    FROM {{weighted_occurrences}}
    WHERE city IS NOT NULL
    GROUP BY city, word)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY once DESC, word)::INT AS rank,
       word, once AS weight, weight_all
FROM weights
WHERE once IS NOT NULL
