SELECT request_id, word, rank, city, list_length
FROM {{keyed_requests}}
JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS list_length FROM {{word_city_lists}})
  ON list_key = word
WHERE route = 'findcities' AND rank <= 6
