SELECT city, word, min(crawled_at)::DATE AS first_day, max(crawled_at)::DATE AS last_day,
       count(*) OVER (PARTITION BY word) = 1 AS only_here
FROM {{weighted_occurrences}}
WHERE city IS NOT NULL
GROUP BY city, word
