SELECT city, row_number() OVER (PARTITION BY city ORDER BY sum(weight) DESC, word)::INT AS rank,
       word, sum(weight) AS weight
FROM {{weighted_occurrences}}
WHERE city IS NOT NULL
GROUP BY city, word
