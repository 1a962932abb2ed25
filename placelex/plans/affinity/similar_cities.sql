WITH profiles AS (
    SELECT city, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY city)) AS value
    FROM {{weighted_city_rankings_no_description}}),
pairs AS (
    SELECT a.city, b.city AS other_city, sum(a.value * b.value) AS similarity
    FROM profiles a JOIN profiles b ON a.word = b.word AND a.city <> b.city
    GROUP BY a.city, b.city)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY round(similarity, 9) DESC, other_city)::INT
           AS rank,
       other_city, similarity
FROM pairs
QUALIFY rank <= 6
