SELECT city, row_number() OVER (PARTITION BY city ORDER BY n, word DESC)::INT AS pos, word, n
FROM {{counted_pairs}}
