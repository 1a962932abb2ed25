SELECT city, field, word, count(*) AS n
FROM {{weighted_occurrences}}
WHERE city IS NOT NULL
GROUP BY city, field, word
