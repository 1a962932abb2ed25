SELECT store, list_key, count(*) AS list_length, sum(score) AS total,
       sum(score) FILTER (rank <= 6) / total AS shown_share
FROM (SELECT 'word_cities' AS store, word AS list_key, rank, n::DOUBLE AS score
      FROM {{word_city_lists}}
      UNION ALL SELECT 'city_words', city, rank, weight FROM {{weighted_city_rankings}})
GROUP BY store, list_key
