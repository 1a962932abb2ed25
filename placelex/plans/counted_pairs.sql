SELECT city, word, count(*) AS n
FROM (SELECT row_id, unnest(string_split(phrase, ' ')) AS word FROM {{event_top_phrases}})
JOIN event_listings USING (row_id)
WHERE city <> ''
GROUP BY city, word
