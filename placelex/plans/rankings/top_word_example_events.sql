SELECT city, word,
       row_number() OVER (PARTITION BY city, word ORDER BY sum(weight) DESC, row_id)::INT
           AS example,
       row_id, event_name, sum(weight) AS contribution
FROM {{weighted_occurrences}}
JOIN (SELECT city, word FROM {{weighted_city_rankings}} WHERE rank <= 6) USING (city, word)
JOIN (SELECT row_id, event_name FROM event_listings) USING (row_id)
GROUP BY city, word, row_id, event_name
QUALIFY example <= 3
