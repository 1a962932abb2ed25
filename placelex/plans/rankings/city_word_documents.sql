SELECT city, coalesce(string_agg(word, ' ' ORDER BY n DESC, word), '') AS events,
       count(word) AS words
FROM (SELECT DISTINCT city FROM event_listings WHERE city <> '')
LEFT JOIN {{counted_pairs}} USING (city)
GROUP BY city
