SELECT city, row_number() OVER (PARTITION BY city ORDER BY sum(weight) DESC, word)::INT AS rank,
       word, sum(weight) AS weight,
       CASE WHEN max(crawled_at) < '2025-03-17' THEN 1
            WHEN max(crawled_at) < '2025-03-24' THEN 2 ELSE 3 END AS last_batch
FROM {{weighted_occurrences}}
WHERE city IS NOT NULL
GROUP BY city, word
