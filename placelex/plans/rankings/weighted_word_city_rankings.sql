SELECT word, row_number() OVER (PARTITION BY word ORDER BY weight DESC, city)::INT AS rank,
       city, weight
FROM {{weighted_city_rankings}}
