SELECT city, row_number() OVER (PARTITION BY city ORDER BY sum(weight) DESC, phrase)::INT AS rank,
       phrase, sum(weight) AS weight
FROM {{weighted_phrases}}
WHERE city IS NOT NULL AND contains(phrase, ' ')
GROUP BY city, phrase
QUALIFY rank <= 6
