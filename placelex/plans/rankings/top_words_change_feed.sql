WITH earlier AS (
    SELECT city, word,
           row_number() OVER (PARTITION BY city ORDER BY sum(weight) DESC, word)::INT AS old_rank
    FROM {{weighted_occurrences}}
    WHERE city IS NOT NULL AND crawled_at < '2025-03-17'
    GROUP BY city, word
    QUALIFY old_rank <= 6),
later AS (SELECT city, word, rank AS new_rank FROM {{weighted_city_rankings}} WHERE rank <= 6)
SELECT city, word,
       CASE WHEN old_rank IS NULL THEN 'enter' WHEN new_rank IS NULL THEN 'leave'
            ELSE 'move' END AS change,
       old_rank, new_rank
FROM earlier FULL JOIN later USING (city, word)
WHERE old_rank IS DISTINCT FROM new_rank
