SELECT group_id,
       row_number() OVER (PARTITION BY group_id ORDER BY sum(weight) DESC, word)::INT AS rank,
       word, sum(weight) AS weight
FROM {{weighted_occurrences}}
WHERE group_id IS NOT NULL
GROUP BY group_id, word
QUALIFY rank <= 6
