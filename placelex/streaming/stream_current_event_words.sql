SELECT city_key AS city, word, count(DISTINCT event_id) AS events
FROM {{current_versions}} JOIN {{listing_keywords}} USING (row_id)
WHERE field = 'event_name' AND city_key IS NOT NULL
GROUP BY city_key, word
