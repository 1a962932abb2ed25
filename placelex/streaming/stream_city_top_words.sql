SELECT * FROM {{weighted_city_rankings}} WHERE rank <= 6
