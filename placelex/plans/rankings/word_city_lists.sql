SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, city)::INT AS rank, city, n
FROM {{counted_pairs}}
