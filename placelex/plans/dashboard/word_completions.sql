WITH offers AS (
    SELECT left(word, unnest(generate_series(1, least(length(word), 10)))) AS typed, word, total
    FROM (SELECT word, sum(n)::BIGINT AS total FROM {{counted_pairs}} GROUP BY word))
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY total DESC, word)::INT AS rank,
       word, total
FROM offers
QUALIFY rank <= 6
