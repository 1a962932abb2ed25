SELECT city AS city_raw, city_key,
       regexp_replace(lower(regexp_replace(city, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')),
                      '[0-9]', '', 'g') AS legacy_key,
       count(*) AS listings,
       if(city_key IS NULL, NULL,
          first_value(city) OVER (PARTITION BY city_key ORDER BY count(*) DESC, city))
           AS display_name
FROM {{keyed_listings}}
WHERE city IS NOT NULL
GROUP BY city, city_key
