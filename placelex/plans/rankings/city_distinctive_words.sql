WITH weights AS (
    SELECT city, word, weight, count(*) OVER (PARTITION BY word) AS cities,
           count(DISTINCT city) OVER () AS all_cities
    FROM {{weighted_city_rankings}}),
scored AS (
    SELECT *, weight * ln(all_cities / cities) AS score FROM weights WHERE cities < all_cities)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(score, 6) DESC, word)::INT AS rank,
       word, cities, score
FROM scored
QUALIFY rank <= 6
