WITH pairs AS {{counted_pairs}}
SELECT 'city_words' AS direction, city AS list_key, word AS item, n FROM pairs
UNION ALL SELECT 'word_cities', word, city, n FROM pairs
