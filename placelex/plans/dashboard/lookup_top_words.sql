SELECT request_id, city, rank, word, list_length
FROM {{keyed_requests}}
JOIN (SELECT *, count(*) OVER (PARTITION BY city) AS list_length FROM {{weighted_city_rankings}})
  ON list_key = city
WHERE route = 'findevents' AND rank <= 6
